"""Replace personal data by made-up data of the same kind.

The same entity gets the same surrogate wherever it occurs, two entities never share
one, and no surrogate is itself an entity of the corpus. Surrogates come from a keyed
digest, so they can be neither guessed nor undone without the key.
"""

from __future__ import annotations

import unicodedata
from functools import reduce
from itertools import groupby
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.llm.tables import saved

_TITLE = "Mr|Mrs|Ms|Miss|Sir|Madam|Herr|Frau|Monsieur|Madame|Señor|Señora"
_OCTET = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
_AFTER = r"""["']?\s{0,2}[=:]\s{0,2}["']?"""  # between a key word and its value
_PHONES = (
    r"\+\d{1,3}[ .-]?\(?\d{2,4}\)?[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",
    r"\+(?=\d(?:[ .()-]{0,3}\d){7})\d{1,3}(?:[ .-]?\(0\))?(?:[ .-]?\d{1,4}){2,6}(?!\d)",  # other groups: +33 6 12 34 56 78
    r"(?<![\p{L}\d])\((?!(?:19|20)\d\d\))\d{2,5}\)[ .-]?\d{3,4}[ .-]?\d{3,4}(?!\d)",  # an area code, not a year
    r"(?=\d)(?<![\p{L}\d.-])(?:(?:1-)?\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}|0\d(?:[ .-]\d{2}){4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4})(?![\d-])",
)
#: What counts as an entity, payment cards aside: ``card_numbers`` finds these.
PATTERNS = {
    "password": rf"""(?=[^\s"'<>,;])(?<=[=:\s"'])(?<=(?i:passw(?:or)?d|passphrase|pwd){_AFTER})[^\s"'<>,;]{{3,}}[^\s"'<>,;.:)]""",
    # A domain has at most 127 labels.
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++){0,125}\.[A-Za-z]{2,}",
    "secret": rf"""(?<![A-Za-z0-9_/+-])(?=[A-Za-z0-9_/+-]{{16}})(?<=(?i:token|secret|(?:api|access|private)[_ -]?key){_AFTER})[A-Za-z0-9_/+-]++""",
    "phone": "|".join(_PHONES),
    "address": rf"(?=\d)(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)",
    "number": r"(?=\d)(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "person": rf"(?=\p{{Lu}})(?<=\b(?:{_TITLE})\.? )\p{{Lu}}\p{{Ll}}+(?: \p{{Lu}}\p{{Ll}}+)?",
}
ENTITY = "|".join(PATTERNS.values())
#: The longest run of up to 19 digits from every place where a group of digits starts.
DIGITS = r"(?=\d)(?<![\p{L}\d])(?=(\d(?:[ -]?\d){12,18})(?![\p{L}\d]))\d"
CARD_LENGTHS = (16, 15, 19, 18, 17, 14, 13)  # the usual ones first
#: A text without any of these has no entity; most texts need no closer look.
HINT = "[0-9@=:]"
#: Letters that stand in for each other, by script, case and sound.
ALPHABETS = ("0123456789", "aeiou", "bcdfghjklmnpqrstvwxyz", "AEIOU", "BCDFGHJKLMNPQRSTVWXYZ", "áéíóúàèùâêîôûäöü",
             "ÁÉÍÓÚÀÈÙÂÊÎÔÛÄÖÜ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "ΑΕΗΙΟΥΩ", "ΒΓΔΖΘΚΛΜΝΞΠΡΣΤΦΧΨ",
             "аеиоуыэюя", "бвгджзклмнпрстфхцчшщ", "АЕИОУЭЮЯ", "БВГДЖЗКЛМНПРСТФХЦЧШЩ")


def _other_letters() -> str:
    """All other letters that have a case, in blocks of 8 of the same script and case."""
    known = set("".join(ALPHABETS))
    letters = [chr(c) for c in range(0x80, 0x10000) if unicodedata.category(chr(c)) in ("Lu", "Ll") and chr(c) not in known]
    kind = lambda c: (unicodedata.name(c, "").split(" ")[0], unicodedata.category(c))
    groups = ("".join(g) for _, g in groupby(sorted(letters, key=kind), kind))
    # The last block of a group is filled up with letters from its beginning.
    return "".join(g + (g * 8)[:-len(g) % 8] for g in groups)


OTHER_LETTERS = _other_letters()
TRIES = 4  # surrogates of the usual length that an entity gets before they grow


def is_card(value: Column) -> Column:
    """Whether digits, with or without spaces and hyphens, are the number of a payment card."""
    digits = F.regexp_replace(value, "[ -]", "")
    return F.call_function("luhn_check", digits) & digits.rlike(r"^(?=\d{13})(?:4|5[1-5]|2[2-7]|3[47]|6(?:011|5))")


def card_numbers(text: Column) -> Column:
    """All distinct payment cards in a text, however their digits are grouped.

    Expiry dates, security codes and other numbers often stand next to a card, so every
    run of whole groups that has a card's length is checked, not just the longest.
    """
    runs = F.array_distinct(F.regexp_extract_all(text, F.lit(DIGITS), F.lit(1)))
    starts = [F.transform(runs, lambda run: F.regexp_extract(run, rf"^\d(?:[ -]?\d){{{n - 1}}}(?!\d)", 0)) for n in CARD_LENGTHS]
    return F.array_distinct(F.filter(F.concat(*starts), is_card))


def entity_pattern(text: Column) -> Column:
    """What to look for in a text: its own payment cards, then ``ENTITY``."""
    cards = F.array_join(card_numbers(text), "|")
    return F.when(cards != "", F.concat(F.lit(r"(?=\d)(?<![\p{L}\d])(?:"), cards, F.lit(r")(?![\p{L}\d])|" + ENTITY))).otherwise(ENTITY)


def entity_kind(value: Column) -> Column:
    """Kind of an entity that ``entity_pattern`` found."""
    return (F.when(value.rlike(f"^(?:{PATTERNS['email']})$"), "email").when(value.rlike(f"^(?:{PATTERNS['phone']})$"), "phone")
            .when(value.rlike(rf"^{_OCTET}(?:\.{_OCTET}){{3}}$"), "address")
            .when(value.rlike(r"^\d{3}-\d{2}-\d{4}$"), "number")
            .when(value.rlike(r"^[\d -]+$") & is_card(value), "card")
            .when(value.rlike(r"^\p{Lu}\p{Ll}+(?: \p{Lu}\p{Ll}+)?$"), "person").otherwise("secret"))


def surrogate(kind: Column, value: Column, key: str, attempt: Column) -> Column:
    """The made-up value for an entity; each ``attempt`` gives another.

    Short names and codes have few others of their length, which may all be taken, so
    from the fifth attempt on each is one letter or digit longer than the last.
    """
    digest = F.sha2(F.concat_ws("|", F.lit(key), kind, value, attempt.cast("string")), 512)
    byte = lambda i: F.conv(F.substring(digest, i % 64 * 2 + 1, F.lit(2)), 16, 10).cast("int")

    def other(c: Column, i: Column) -> Column:
        at = F.instr(F.lit(OTHER_LETTERS), c) - 1
        out = F.when((c > "\x7f") & (at >= 0), F.substring(F.lit(OTHER_LETTERS), at - at % 8 + byte(i) % 8 + 1, F.lit(1))).otherwise(c)
        for letters in ALPHABETS:
            out = F.when(F.instr(F.lit(letters), c) > 0,
                         F.substring(F.lit(letters), byte(i) % len(letters) + 1, F.lit(1))).otherwise(out)
        return out

    swapped = F.array_join(F.transform(F.split(value, ""), other), "")
    hexadecimal = F.substring(F.concat(digest, F.repeat(F.sha2(digest, 512), 8)), F.lit(1), F.greatest(F.length(value), F.lit(16)))
    # Short secrets get longer surrogates: there are too few short ones for all to differ.
    short = ~value.rlike("^(?:[_/+-]*[A-Za-z0-9]){16}[A-Za-z0-9_/+-]*$")
    country = F.regexp_extract(value, r"^\+\d{1,3}(?=[ .(-])|^\+\d|^\(?0", 0)
    # A card keeps its network's first two digits, and its last digit makes the checksum right.
    body = F.concat(F.substring(value, 1, 2), F.substring(swapped, F.lit(3), F.length(value) - 3))
    card = F.filter(F.transform(F.split(F.lit("0,1,2,3,4,5,6,7,8,9"), ","), lambda d: F.concat(body, d)),
                    lambda v: F.call_function("luhn_check", F.regexp_replace(v, "[ -]", "")))[0]
    # A name keeps its last letter, which marks gender in many languages; its title stays as well.
    more = F.greatest(attempt - (TRIES - 1), F.lit(0))
    digits = F.substring(F.translate(F.repeat(digest, 8), "abcdef", "012345"), F.lit(65), more)
    # More letters are drawn for the last one, so that they have its script and case.
    letters = F.array_join(F.transform(F.split(F.repeat(F.substring(value, -1, 1), more), ""), lambda c, i: other(c, i + 32)), "")
    name = F.concat(F.substring(swapped, F.lit(1), F.length(value) - 1), F.when(more > 0, letters).otherwise(""), F.substring(value, -1, 1))
    made = (F.when(kind == "email", F.concat(F.substring_index(swapped, "@", 1), F.lit("@mail"), byte(F.lit(62)).cast("string"),
                                             byte(F.lit(63)).cast("string"), F.lit(".example."),
                                             F.when(value.endswith(".org"), "org").when(value.endswith(".net"), "net").otherwise("com")))
            .when(kind == "phone", F.concat(country, F.substring(swapped, F.length(country) + 1, F.length(value))))
            .when(kind == "address", F.concat_ws(".", *((byte(F.lit(i)) % 223 + 1).cast("string") for i in range(4))))
            .when(kind == "card", card).when(kind == "person", name)
            .when((kind == "secret") & (short | value.rlike("^[0-9a-f]+$") & (F.length(value) <= 512)), hexadecimal)
            .otherwise(swapped))
    return (F.when(kind == "person", made).when(kind == "email", F.concat(digits, made)).otherwise(F.concat(made, digits)))


def surrogate_table(entities: DataFrame, key: str) -> DataFrame:
    """``value, surrogate`` for distinct ``kind, value``: no two surrogates are equal, and none is an entity."""
    table, next_one = entities.withColumn("attempt", F.lit(0)), surrogate(F.col("kind"), F.col("value"), key, F.col("attempt"))
    while True:
        made = saved(table.withColumn("surrogate", next_one), "surrogates")
        taken = (made.groupBy("surrogate").agg(F.count("*").alias("n"), F.min(F.struct("attempt", "value")).alias("first"))
                 .where("n > 1").select("surrogate", F.col("first.value").alias("owner")))
        real = made.select(F.col("value").alias("surrogate"), F.lit(True).alias("real"))
        again = (made.join(taken, "surrogate", "left").join(real, "surrogate", "left")
                 .withColumn("again", F.coalesce("real", F.col("owner") != F.col("value"), F.lit(False))))
        if again.where("again").isEmpty():
            return made.select("value", "surrogate")
        table = again.select("kind", "value", (F.col("attempt") + F.col("again").cast("int")).alias("attempt"))


def replace_entities(documents: DataFrame, key: str) -> DataFrame:
    """Replace every entity in ``text`` by its surrogate.

    Returns all rows and columns of ``documents`` with the new ``text``, and the number
    of ``replaced`` entities, which replaces a column of that name. Texts without
    entities, null and empty ones included, stay as they are. Rows that repeat each
    other get equal results.
    """
    hint = F.coalesce(reduce(or_, (F.col("text").contains(title) for title in _TITLE.split("|")), F.col("text").rlike(HINT)), F.lit(False))
    pattern = entity_pattern(F.col("text"))
    found = F.when(hint, F.regexp_extract_all("text", pattern, F.lit(0)))
    rows = documents.drop("replaced").withColumn("_row", F.xxhash64("text"))
    mentions = saved(rows.select("_row", F.explode(F.array_distinct(found)).alias("value"))
                     .withColumn("kind", entity_kind(F.col("value"))).distinct(), "mentions")
    table = surrogate_table(mentions.select("kind", "value").distinct(), key)
    # Rows with equal text have equal entities; should two texts share a hash, both find theirs here.
    # Saved before the join, so that Spark can split a text with very many copies.
    maps = saved(mentions.join(table, "value").groupBy("_row")
                 .agg(F.map_from_entries(F.collect_set(F.struct("value", "surrogate"))).alias("_map")), "maps")
    changed = F.transform("_found", lambda v: F.coalesce(F.try_element_at("_map", v), v))
    parts = F.zip_with(F.split("text", F.col("_pattern"), -1), F.concat(changed, F.array(F.lit(""))), lambda a, b: F.concat(a, F.coalesce(b, F.lit(""))))
    # Only texts that may hold an entity are shuffled; most can't.
    looked_up = (rows.where(hint).join(maps, "_row", "left").withColumn("_pattern", F.when(F.col("_map").isNotNull(), pattern))
                 .withColumn("_found", F.regexp_extract_all("text", F.col("_pattern"), F.lit(0)))
                 .withColumn("replaced", F.coalesce(F.size(F.filter("_found", lambda v: F.map_contains_key("_map", v))), F.lit(0)))
                 .withColumn("text", F.when(F.col("_map").isNull(), F.col("text")).otherwise(F.array_join(parts, "")))
                 .drop("_row", "_pattern", "_map", "_found"))
    return looked_up.unionByName(documents.drop("replaced").where(~hint).withColumn("replaced", F.lit(0)))
