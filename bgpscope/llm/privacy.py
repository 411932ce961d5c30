"""Surrogates for personal data: keyed replacements that keep type, script, gender and format.

Detected are e-mail and IPv4 addresses, payment card and phone numbers,
passwords, tokens and access keys, and names after a form of address.  A
replacement depends only on a secret key and on the entity's normal form, so
every mention of one entity gets the same surrogate in all documents.  Before
anything is replaced, the surrogates of all entities are compared: where two
entities share one, or one is itself an entity of the corpus, another is drawn, which
gets longer where too few of the same length are left.

Everything is built from DataFrame functions.  NULL texts stay NULL; texts
without personal data are returned as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEMALE = ["Mrs", "Ms", "Miss", "Frau", "Señora", "Sra", "Madame", "Mme", "Госпожа"]
MALE = ["Mr", "Herr", "Señor", "Sr", "Monsieur", "Господин"]
ADDRESS = rf"(?:{'|'.join(FEMALE + MALE)})\.?"
OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
PATTERNS = [
    r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]+(?:\.[\p{L}\p{N}-]+)+",
    rf"(?<![\d.]){OCTET}(?:\.{OCTET}){{3}}(?!\.?\d)",
    r"(?<![\d+])\d(?:[ -]?\d){12,18}(?!\d)",
    r"(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"\+\d{1,3}(?:[ .-]?\d{2,4}){2,5}(?!\d)",
    r"\bAKIA[0-9A-Z]{16}\b",
    r"(?<=[=:][\s\"']{0,3})(?<=\b(?:password|passwd|secret|token|api_key)\s{0,2}[=:]\s{0,2}[\"']?)[^\s\"'=:][^\s\"']{5,}",
    rf"\b{ADDRESS} \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
]
ENTITY = "|".join(PATTERNS)
#: For each script, its letters and what a hexadecimal digit stands for as a consonant and as a vowel.
SCRIPTS = [
    ("[А-Яа-яЁё]", "бвгджзклмнпрстфх", "аеиоуаеиоуаеиоуа", "а", "н"),
    ("[Α-Ωα-ω]", "βγδζθκλμνξπρστφχ", "αεηιουαεηιουαεηι", "α", "ν"),
    (r"\p{L}", "bcdfghjklmnprstv", "aeiouaeiouaeioua", "a", "n"),
]
HEX = "0123456789abcdef"


def kind_of(mention: Column) -> Column:
    return (F.when(mention.rlike(rf"^{ADDRESS} \p{{Lu}}"), "name").when(mention.rlike(r"^[^\s@]+@[^\s@]+\.[^\s@]+$"), "email")
            .when(mention.rlike(r"^\d+(?:\.\d+){3}$"), "ip").when(mention.rlike(r"^\d(?:[ -]?\d){12,18}$"), "card")
            .when(mention.rlike(r"^[+(][\d ().-]+$"), "phone").otherwise("secret"))


def normal_form(mention: Column, kind: Column) -> Column:
    """What all spellings of an entity have in common."""
    return (F.when(kind.isin("card", "phone"), F.regexp_replace(mention, r"\D", ""))
            .when(kind == "name", F.lower(F.regexp_replace(mention, rf"^{ADDRESS} ", "")))
            .when(kind == "email", F.lower(mention)).otherwise(mention))


def keyed_hex(key: str, *parts: Column) -> Column:
    return F.sha2(F.concat_ws("\x1f", F.lit(key), *[p.cast("string") for p in parts]), 512)


def in_format(value: Column, stream: Column) -> Column:
    """Replace each digit by a digit and each letter by one of its script and case."""
    def drawn(i: Column) -> Column:
        char = F.substring(value, i, F.lit(1))
        order = F.length(F.regexp_replace(F.substring(value, F.lit(1), i), r"[^\p{L}\p{N}]", ""))
        digit = F.substring(stream, F.pmod(order, F.lit(128)) + 1, F.lit(1))
        new = F.when(char.rlike(r"\d"), F.translate(digit, "abcdef", "246813"))
        for letters, consonants, vowels, *_ in SCRIPTS:
            new = new.when(char.rlike(letters), F.when(order % 2 == 1, F.translate(digit, HEX, consonants)).otherwise(F.translate(digit, HEX, vowels)))
        return F.when(char.rlike(r"\p{Lu}"), F.upper(new)).otherwise(F.coalesce(new, char))

    return F.when(F.length(value) == 0, value).otherwise(F.array_join(F.transform(F.sequence(F.lit(1), F.length(value)), drawn), ""))


def with_check_digit(card: Column) -> Column:
    """End a card number with the digit that makes its checksum right."""
    body = F.regexp_replace(card, r"\d$", "")
    digits = F.reverse(F.regexp_replace(body, r"\D", ""))
    values = F.transform(F.sequence(F.lit(1), F.length(digits)), lambda i: F.substring(digits, i, F.lit(1)).cast("int") * (F.lit(1) + i % 2))
    total = F.aggregate(values, F.lit(0), lambda a, x: a + F.when(x > 9, x - 9).otherwise(x))
    return F.concat(body, F.pmod(-total, F.lit(10)).cast("string"))


def lengthened(value: Column, attempt: Column) -> Column:
    """The value with one more of its last letter or digit for every second attempt.

    Short values have few surrogates of their length; so there is always one left.
    """
    last = F.regexp_extract(value, r"([\p{L}\p{N}])[^\p{L}\p{N}]*$", 1)
    return F.concat(value, F.repeat(F.when(last == "", "a").otherwise(last), F.floor(attempt / 2).cast("int")))


def surrogate(mention: Column, kind: Column, entity: Column, attempt: Column, key: str) -> Column:
    stream = keyed_hex(key, kind, entity, attempt)
    local, domain = F.substring_index(mention, "@", 1), F.lower(F.substring_index(mention, "@", -1))
    ending = F.regexp_extract(domain, r"\.[^.]+$", 0)
    site = F.regexp_replace(domain, r"\.[^.]+$", "")
    email = F.concat(in_format(lengthened(local, attempt), stream), F.lit("@"), in_format(site, keyed_hex(key, F.lit("site"), site)), ending)

    octets = [F.conv(F.substring(stream, i, 2), 16, 10) for i in (1, 3, 5)]
    # Private addresses first; if they run short, all others.
    network = F.when(attempt < 4, "10").otherwise(F.conv(F.substring(stream, 7, 2), 16, 10))
    code = F.regexp_extract(mention, r"^\+\d{1,3}(?=[ (.-])", 0)
    phone = F.concat(code, F.regexp_replace(in_format(lengthened(F.substring(mention, F.length(code) + 1, F.lit(99)), attempt), stream), r"^(\D*)[01]", "$12"))
    card = with_check_digit(F.concat(F.substring(mention, 1, 1), F.substring(in_format(mention, stream), 2, 99)))

    address = F.regexp_extract(mention, rf"^{ADDRESS} ", 0)
    words = F.split(F.regexp_replace(mention, rf"^{ADDRESS} ", ""), " ")
    new = F.transform(words, lambda w: in_format(lengthened(w, attempt), keyed_hex(key, F.lit("name"), F.lower(w), attempt)))
    female = address.rlike(rf"^(?:{'|'.join(FEMALE)})\b")
    endings = F.lit("")
    for letters, _, _, woman, man in reversed(SCRIPTS):
        endings = F.when(F.element_at(words, 1).rlike(letters), F.when(female, woman).otherwise(man)).otherwise(endings)
    given = F.concat(F.element_at(new, 1), endings)
    name = F.concat(address, F.when(F.size(new) == 1, F.element_at(new, 1)).otherwise(F.concat_ws(" ", given, F.element_at(new, -1))))
    return (F.when(kind == "email", email).when(kind == "ip", F.concat_ws(".", network, *octets)).when(kind == "phone", phone)
            .when(kind == "card", card).when(kind == "name", name).otherwise(in_format(lengthened(mention, attempt), stream)))


def surrogates(mentions: DataFrame, key: str) -> DataFrame:
    """A distinct surrogate for each entity behind the distinct ``mention`` strings."""
    kind = kind_of(F.col("mention"))
    drawn = mentions.withColumn("kind", kind).withColumn("entity", normal_form(F.col("mention"), F.col("kind"))).withColumn("attempt", F.lit(0))
    while True:
        drawn = drawn.withColumn("surrogate", surrogate(*map(F.col, ("mention", "kind", "entity", "attempt")), key)).checkpoint()
        new = drawn.select("kind", "entity", normal_form(F.col("surrogate"), F.col("kind")).alias("new"))
        first = new.groupBy("kind", "new").agg(F.min("entity").alias("first"), F.max("entity").alias("last")).where("first < last")
        shared = new.join(first, ["kind", "new"]).where("entity > first").select("kind", "entity")
        known = drawn.select("kind", F.col("entity").alias("new")).distinct()
        clashes = shared.unionByName(new.join(known, ["kind", "new"]).select("kind", "entity")).distinct().withColumn("again", F.lit(1)).checkpoint()
        if clashes.isEmpty():
            return drawn.select("mention", "kind", "surrogate")
        drawn = (drawn.join(clashes, ["kind", "entity"], "left")
                 .withColumn("attempt", F.col("attempt") + F.coalesce("again", F.lit(0))).drop("again", "surrogate"))


def replace_private_data(documents: DataFrame, key: str) -> DataFrame:
    """Replace all personal data in ``doc_id, text``; adds ``n_replaced``, the number of mentions."""
    texts = documents.select("doc_id", "text")
    # Ids may be NULL or repeated, so surrogates find their way back by the text itself.
    found = texts.where(F.col("text").rlike(ENTITY)).withColumn("digest", F.unhex(F.sha2("text", 256)))
    mentions = (found.select("digest", F.posexplode(F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))).alias("at", "mention"))
                .checkpoint())
    table = surrogates(mentions.select("mention").distinct(), key)
    new = (mentions.distinct().join(table, "mention").groupBy("digest")
           .agg(F.array_sort(F.collect_list(F.struct("at", "surrogate")))["surrogate"].alias("new")))
    between = F.split("text", ENTITY, -1)
    replaced = found.join(new, "digest").select(
        "doc_id", F.array_join(F.zip_with(between, F.concat("new", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "").alias("text"),
        F.size("new").cast("long").alias("n_replaced"))
    plain = texts.where(~F.coalesce(F.col("text").rlike(ENTITY), F.lit(False))).withColumn("n_replaced", F.lit(0).cast("long"))
    return replaced.unionByName(plain)
