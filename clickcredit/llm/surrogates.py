"""Replace personal data by keyed surrogates, with DataFrame functions only.

Detected e-mail addresses, phone, card and identity numbers, network addresses,
credentials and titled person names each get a made-up value of the same shape:
digits stay digits, vowels vowels, consonants consonants, capitals capitals, all
in the same script, and a given name ends as the title's gender suggests. The
same entity gets the same surrogate in every document; different entities never
share one, and no surrogate equals a value that occurs in the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickcredit.llm.tables import written

WORD = r"\p{L}\p{N}"
FEMALE_TITLES = "Mrs|Ms|Miss|Frau|Señora|Sra|Madame|Mme|Г-жа|Госпожа"
MALE_TITLES = "Mr|Herr|Señor|Sr|Monsieur|Г-н|Господин"
CREDENTIAL = r"(?i:password|passwd|pwd|token|secret|api[_-]?key)\s{0,2}[=:]\s{0,2}[\"']?"

PATTERNS = {
    "email": rf"(?<![{WORD}._%+-])[{WORD}._%+-]++@[{WORD}-]+(?:\.[{WORD}-]+)+",
    "credential": rf"(?<![{WORD}])(?:{CREDENTIAL}[A-Za-z0-9+/_-]{{8,}}|AKIA[0-9A-Z]{{16}}|[0-9a-fA-F]{{32,}})(?![{WORD}])",
    "phone": r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)[ .-]?)?\d{2,4}(?:[ .-]?\d{2,4}){1,3}(?!\d)|(?<![\p{L}\p{N}])(?:\(\d{3}\) ?|\d{3}-)\d{3}-\d{4}(?!\d)",
    "address": r"(?<![\p{L}\p{N}.])(?:25[0-5]|2[0-4]\d|1?\d?\d)(?:\.(?:25[0-5]|2[0-4]\d|1?\d?\d)){3}(?![\p{L}\p{N}]|\.\d)",
    "number": r"(?<![\p{L}\p{N}])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{3}-\d{2}-\d{4})(?![\p{L}\p{N}])",
    "person": rf"(?<!\p{{L}})(?:{FEMALE_TITLES}|{MALE_TITLES}|Dr|Prof)\.? \p{{Lu}}\p{{L}}+(?: \p{{Lu}}\p{{L}}+)?",
}
ANY = "|".join(f"(?:{p})" for p in PATTERNS.values())

# What stays in front of a value: a country code, a credential's name, a title.
KEPT_FRONT = rf"^(?:\+\d{{1,3}}(?=\D)|{CREDENTIAL}|AKIA|(?:{FEMALE_TITLES}|{MALE_TITLES}|Dr|Prof)\.? )"
KEPT_END = r"(?<=@.{1,250})\.[^.@]+$"

# Letters that may replace one another: vowels, then consonants, of each script.
LETTERS = ("aeiou", "bcdfghjklmnpqrstvwxyz", "áéíóúàèìòùâêîôûäöüãõ", "ñçß", "аеиоуыэюя", "бвгджзйклмнпрстфхцчшщ", "αεηιουω", "βγδζθκλμνξπρστφχψ", "王李张刘陈杨黄赵吴周徐孙马朱胡郭何高林罗")
HEX = "0123456789abcdef"
DRAWS = 5


def _pick(letters: str, number: Column) -> Column:
    return F.substring(F.lit(letters), (F.pmod(number, F.lit(len(letters))) + 1).cast("int"), 1)


def _kind(value: Column) -> Column:
    found = F.lit("number")
    for kind in ("person", "address", "phone", "credential", "email"):
        found = F.when(value.rlike(f"^(?:{PATTERNS[kind]})$"), kind).otherwise(found)
    return found


def draw_surrogates(named: DataFrame, key: str) -> DataFrame:
    """Add a ``surrogate`` of the same shape to each row (value, kind, entity, tries); a seed decides every character.

    A shape has only so many values. Where DRAWS of them in a row are taken, the
    shape is all but full, and each further try adds a character.

    What the characters of a value share is computed first, in columns of its
    own. Repeated for each use, it would make a plan so large that Spark's
    driver needs hundreds of megabytes to optimize and compile it.
    """
    columns = [F.col(c) for c in ("value", "kind", "entity", "tries")]
    value, kind, _, tries = columns
    front, seed, shaped = F.col("front"), F.col("seed"), F.col("shaped")
    seeds = F.sha2(F.concat_ws("|", F.lit(key), "kind", "entity", "tries"), 256)
    rows = named.select(*columns, seeds.alias("seed"), F.length(F.regexp_extract(value, KEPT_FRONT, 0)).alias("front"))

    filler = F.expr("repeat('b', greatest(tries - {0}, 0))".format(DRAWS - 1))
    filler = F.when(F.substring(value, front + 1, 1).rlike("[0-9]"), F.translate(filler, "b", "0")).otherwise(filler)
    longer = F.concat(F.substring(value, F.lit(1), front + 1), filler, F.substring(value, front + 2, F.length(value)))
    rows = rows.withColumn("shaped", F.when((kind == "address") | (tries < DRAWS), value).otherwise(longer))

    body = F.substring(shaped, front + 1, F.length(shaped))
    # The last letter of the given name in "title given family".
    given = F.when(shaped.rlike(r"^\S+ \S+ \S+$"), F.length(shaped) - F.length(F.substring_index(shaped, " ", -1)) - 1)
    rows = rows.withColumns({
        "end": F.length(shaped) - F.length(F.regexp_extract(shaped, KEPT_END, 0)),
        "is_hex": (kind == "credential") & body.rlike("^[0-9a-fA-F]+$"),
        "all_capitals": body.rlike("[A-F]") & (F.upper(body) == body),
        "female": F.when(shaped.rlike(rf"^(?:{FEMALE_TITLES})\b"), given),
        "male": F.when(shaped.rlike(rf"^(?:{MALE_TITLES})\b"), given),
    })

    def numbered(i: Column) -> Column:
        place = F.length(F.regexp_replace(F.substring(shaped, front + 1, i - front), rf"[^{WORD}]", ""))
        return F.struct(i.alias("at"), F.substring(shaped, i, 1).alias("old"), F.xxhash64(seed, place).alias("number"))

    def character(of: Column) -> Column:
        i, old, number = of["at"], of["old"], of["number"]
        new = F.when(old.rlike(r"\p{L}"), _pick(LETTERS[1], number)).otherwise(old)
        for letters in LETTERS:
            new = F.when(F.lit(letters).contains(F.lower(old)), _pick(letters, number)).otherwise(new)
        for given_end, latin, cyrillic in (("female", "a", "а"), ("male", "nrsl", "нрсл")):
            ending = F.when(old.rlike(r"\p{IsCyrillic}"), _pick(cyrillic, number)).otherwise(_pick(latin, number))
            new = F.when(i == F.col(given_end), ending).otherwise(new)
        new = F.when(F.lower(old) == old, new).otherwise(F.upper(new))
        new = F.when(old.rlike("[0-9]"), F.pmod(number, F.lit(10)).cast("string")).otherwise(new)
        digit = _pick(HEX, number)
        new = F.when(F.col("is_hex"), F.when(F.col("all_capitals") | (F.lower(old) != old), F.upper(digit)).otherwise(digit)).otherwise(new)
        return F.when((i <= front) | (i > F.col("end")), old).otherwise(new)

    def octet(part: Column, i: Column) -> Column:
        number = F.xxhash64(seed, i)
        same_length = F.when(F.length(part) == 3, F.pmod(number, F.lit(156)) + 100).when(F.length(part) == 2, F.pmod(number, F.lit(90)) + 10).otherwise(F.pmod(number, F.lit(10)))
        return F.when(tries < DRAWS, same_length).otherwise(F.pmod(number, F.lit(256))).cast("string")

    address = F.array_join(F.transform(F.split(shaped, r"\."), octet), ".")
    characters = F.transform(F.transform(F.sequence(F.lit(1), F.length(shaped)), numbered), character)
    return rows.select(*columns, F.when(kind == "address", address).otherwise(F.array_join(characters, "")).alias("surrogate"))


def surrogate_table(values: DataFrame, key: str) -> DataFrame:
    """A surrogate for each value of the column ``value``: (value, surrogate).

    Spellings of one entity that differ in case or separators get surrogates
    that differ in the same way. An entity whose surrogate occurs as a real
    value, or belongs to another entity as well, draws again. Where a shape has
    no free values left, surrogates are longer than the values.
    """
    kind = _kind(F.col("value"))
    bare = F.lower(F.regexp_replace(F.regexp_replace("value", KEPT_FRONT, ""), r"[\s()+-]", ""))
    named = values.select("value").distinct().select("value", kind.alias("kind"), bare.alias("entity"), F.lit(0).alias("tries"))
    named = written(named, "entities")
    while True:
        drawn = written(draw_surrogates(named, key), "surrogates")
        shared = drawn.groupBy("surrogate").agg(F.min("entity").alias("first"), F.max("entity").alias("last")).where("first <> last")
        clashes = drawn.join(shared, "surrogate").where("entity <> first").select("kind", "entity")
        clashes = clashes.unionByName(drawn.join(values.select(F.col("value").alias("surrogate")).distinct(), "surrogate", "left_semi").select("kind", "entity")).distinct()
        clashes = written(clashes.withColumn("again", F.lit(1)), "clashes")
        if clashes.isEmpty():
            return drawn.select("value", "surrogate")
        named = drawn.drop("surrogate").join(clashes, ["kind", "entity"], "left").select("value", "kind", "entity", (F.col("tries") + F.coalesce("again", F.lit(0))).alias("tries"))


def with_surrogates(documents: DataFrame, key: str) -> DataFrame:
    """Replace the personal data in ``text``; all other columns stay as they are.

    Returns every row of ``documents`` with its columns in the same order, and
    a last column ``replaced``, the number of replacements (a column of that
    name in the input is overwritten). A null text stays null.
    """
    rows = documents.drop("replaced")
    rows = rows.select(F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row"), F.coalesce(F.regexp_extract_all("text", F.lit(ANY), F.lit(0)), F.array().cast("array<string>")).alias("found"))
    # Read back from a table, ``spread`` is a join key like any other and no known constant.
    lists = written(rows.where(F.size("found") > 0).select("found").distinct().withColumn("spread", F.lit(0).cast("bigint")), "found")
    each = lists.select("found", "spread", F.posexplode("found").alias("place", "value"))
    table = surrogate_table(each.select("value"), key)
    replacements = each.join(table, "value").groupBy("found", "spread").agg(F.array_sort(F.collect_list(F.struct("place", "surrogate"))).alias("new"))
    replacements = replacements.select("found", "spread", F.col("new.surrogate").alias("new"))
    # Texts without personal data match nothing; their hash spreads them evenly over the join.
    spread = F.when(F.size("found") == 0, F.xxhash64("row.text")).otherwise(F.lit(0))
    joined = rows.withColumn("spread", spread).join(replacements, ["found", "spread"], "left")
    between = F.split("row.text", ANY, -1)
    text = F.array_join(F.zip_with(between, F.array_append("new", F.lit("")), lambda a, b: F.concat(a, b)), "")
    columns = [F.when(F.col("new").isNull(), F.col("row.text")).otherwise(text).alias("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns if c != "replaced"]
    return joined.select(*columns, F.size("found").alias("replaced"))
