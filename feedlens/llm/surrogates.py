"""Personal data replaced by made-up values of the same type.

Addresses, phone, card, account and identity numbers, network addresses, access
tokens and names after a form of address are found by pattern. The words of such
a name are then replaced wherever the document uses them again. Each value gets a surrogate
drawn from a secret key, so the same value is replaced alike everywhere, also
when it is written with other separators or letter case. Surrogates keep the
format, names also gender and script. A value whose surrogate is taken by
another value, or exists as a real one, draws again, so that different values
stay different.

Everything runs as DataFrame expressions. Texts are never shuffled: surrogates
are computed in place, and only values that had to draw again are looked up.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedlens.session import fresh_dir

WOMEN = "Mrs|Ms|Miss|Mme|Mlle|Frau|Señora|Sra|Г-жа"
MEN = "Mr|Herr|Señor|Sr|Г-н"
# The first letters are tested before the alternatives, which keeps the search fast.
TITLE = rf"(?=[MDFHPSГ])(?:{WOMEN}|{MEN}|Mx|Dr|Prof)\.? "
NAME = r"\p{Lu}[\p{L}'’-]+"
KINDS = {
    "email": r"(?<![\p{L}\p{N}._%+-])[\p{L}\p{N}._%+-]{1,64}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63}){1,8}",
    "token": r"(?<![\p{L}\p{N}_-])(?:[0-9a-f]{32,}+|[0-9A-F]{32,}+|(?:AKIA|ghp_|sk-)[A-Za-z0-9]{16,}+)(?![\p{L}\p{N}_-])",
    "phone": r"(?<![\d+])(?:(?:\+\d{1,3}[ .-]?)?\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\+\d{1,3}(?:[ .-]\d{2,4}){2,4}|\+\d{8,15}|\d{3}([ .-])\d{3}\1\d{4}|0\d{2,4}[ /-]\d{5,8})(?!\d)",
    "card": r"(?<![\d+.-])(?:3[47]\d\d[ -]\d{6}[ -]\d{5}|\d{4}(?:[ -]?\d{4}){2}[ -]?\d{1,7})(?!\d)",
    "account": r"(?<![\p{L}\p{N}])[A-Z]{2}\d{2} ?(?:[A-Z]{4}|\d{4})(?: ?\d{4}){2,6}(?: ?\d{1,3})?(?![\p{L}\p{N}])",
    "network6": r"(?<![\p{L}\p{N}:])(?=[A-Fa-f:]*\d)(?:(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}|(?:[0-9A-Fa-f]{1,4}:){1,6}(?::[0-9A-Fa-f]{1,4}){1,6})(?![\p{L}\p{N}:])",
    "identity": r"(?<![\d-])\d{3}-\d{2}-\d{4}(?![\d-])",
    "network": r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?!\d|\.\d)",
    "name": rf"(?<!\p{{L}}){TITLE}{NAME}(?: {NAME}){{0,2}}",
}
NUMBERS = "|".join(KINDS[k] for k in ("phone", "card", "identity", "network"))
# No mention starts inside a word.
ANY = rf"(?<![\p{{L}}\p{{N}}])(?:{KINDS['network6']}|(?=[\d+(])(?:{NUMBERS})|{KINDS['account']}|{KINDS['name']}|{KINDS['token']}|{KINDS['email']})"
# What every text with a mention contains.
SIGNS = rf"[0-9@]|{TITLE}\p{{Lu}}"
DIGIT_KINDS = ["phone", "card", "identity"]
SYLLABLES = [c + v for c in "bdfgklmnprstvz" for v in "aeiou"]
LATIN, CYRILLIC = "bdfgklmnprstvzaeiou", "бдфгклмнпрствзаеиоу"
ENDINGS = {"woman": "a", "man": "n", "person": "i", "surname": "r"}


def _mentions(text: str) -> Column:
    """All mentions in a text column, in order."""
    return F.when(F.col(text).rlike(SIGNS), F.regexp_extract_all(text, F.lit(ANY), F.lit(0))).otherwise(F.array().cast("array<string>"))


def _kind(mention: Column) -> Column:
    kind = F.when(mention.contains("@"), "email")
    for name in ("token", "identity", "network", "network6", "account", "phone", "card"):
        kind = kind.when(mention.rlike(rf"^(?:{KINDS[name]})$"), name)
    return kind.otherwise("name")


def _values(mention: Column, kind: Column) -> Column:
    """What a mention identifies, as (kind, value) pairs: one, or one for each word of a name."""
    words = F.split(F.regexp_replace(mention, rf"^{TITLE}", ""), " ")
    forename = F.when(mention.rlike(rf"^(?:{WOMEN})\b"), "woman").when(mention.rlike(rf"^(?:{MEN})\b"), "man").otherwise("person")
    names = F.transform(words, lambda w, i: F.struct(F.when(i == F.size(words) - 1, "surname").otherwise(forename).alias("kind"), F.lower(w).alias("value")))
    digits = F.regexp_replace(F.regexp_replace(mention, r"^\+\d{1,3}(?=[ .(-])", ""), r"\D", "")
    value = F.when(kind.isin(DIGIT_KINDS), digits).when(kind == "account", F.lower(F.replace(mention, F.lit(" ")))).otherwise(F.lower(mention))
    return F.when(kind == "name", names).otherwise(F.array(F.struct(kind.alias("kind"), value.alias("value"))))


def _pick(choices: str, seed: Column, place: Column) -> Column:
    return F.substring(F.lit(choices), (F.pmod(F.xxhash64(seed, place), F.lit(len(choices))) + 1).cast("int"), F.lit(1))


def _surrogate(kind: Column, value: Column, draws: Column, key: str) -> Column:
    """The surrogate of a value on its ``draws``-th try, in lower case and without separators."""
    seed = F.sha2(F.concat_ws("|", F.lit(key), kind, value, draws.cast("string")), 256)
    syllables = F.transform(F.sequence(F.lit(0), draws + 2), lambda i: F.element_at(
        F.array(*map(F.lit, SYLLABLES)), (F.pmod(F.xxhash64(seed, i), F.lit(len(SYLLABLES))) + 1).cast("int")))
    ending = F.lit("")
    for name, letter in ENDINGS.items():
        ending = F.when(kind == name, letter).otherwise(ending)
    name = F.concat(F.array_join(syllables, ""), ending)
    name = F.when(value.rlike(r"^\p{IsCyrillic}"), F.translate(name, LATIN, CYRILLIC)).otherwise(name)
    parts = F.transform(F.split(value, r"\."), lambda _, i: (F.pmod(F.xxhash64(seed, i), F.lit(254)) + 1).cast("string"))
    hexadecimal = value.rlike("^[0-9a-f:]+$")
    last_label = F.length(value) - F.length(F.substring_index(value, ".", -1))

    def letter(c: Column, i: Column) -> Column:
        return (
            F.when(((kind == "email") & (i >= last_label)) | ((kind == "account") & (i < 2)), c).when(c.rlike(r"\d"), _pick("0123456789", seed, i))
            .when(~c.rlike(r"\p{L}"), c).when(hexadecimal, _pick("abcdef", seed, i))
            .otherwise(_pick("abcdefghijklmnopqrstuvwxyz", seed, i))
        )

    return F.when(kind.isin(list(ENDINGS)), name).when(kind == "network", F.array_join(parts, ".")).otherwise(
        F.array_join(F.transform(F.split(value, ""), letter), ""))


def _replacement(mention: Column, redrawn: Column, key: str) -> Column:
    """A mention with its values replaced and its title, country code, separators and letter case kept."""
    kind = _kind(mention)
    new = F.transform(_values(mention, kind), lambda v: _surrogate(
        v["kind"], v["value"], F.coalesce(F.try_element_at(redrawn, F.concat_ws(":", v["kind"], v["value"])), F.lit(0)), key))
    code = F.regexp_extract(mention, r"^\+\d{1,3}(?=[ .(-])", 0)
    rest = F.substring(mention, F.length(code) + 1, F.length(mention))
    digits = F.array_join(F.transform(F.split(rest, ""), lambda c, i: F.when(
        c.rlike(r"\d"), F.substring(new[0], F.length(F.regexp_replace(F.substring(rest, F.lit(1), i + 1), r"\D", "")), F.lit(1))).otherwise(c)), "")
    cased = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(
        c != F.lower(c), F.upper(F.substring(new[0], i + 1, F.lit(1)))).otherwise(F.substring(new[0], i + 1, F.lit(1)))), "")
    account = F.array_join(F.transform(F.split(mention, ""), lambda c, i: F.when(c == " ", c).otherwise(
        F.upper(F.substring(new[0], F.length(F.replace(F.substring(mention, F.lit(1), i + 1), F.lit(" "))), F.lit(1))))), "")
    name = F.concat(F.regexp_extract(mention, rf"^{TITLE}", 0), F.array_join(F.transform(new, F.initcap), " "))
    return F.when(kind == "name", name).when(kind == "network", new[0]).when(kind == "account", account).when(kind.isin(DIGIT_KINDS), F.concat(code, digits)).otherwise(cased)


def _names_again(text: Column, found: Column, new: Column) -> Column:
    """``text`` with the words of found names replaced wherever they stand alone, and how many were: (text, n).

    ``new`` holds the replacement of each mention in ``found``. A word of
    several names follows the first.
    """
    def words(mention: Column) -> Column:
        return F.split(F.regexp_replace(mention, rf"^{TITLE}", ""), " ")

    pairs = F.flatten(F.transform(F.filter(F.arrays_zip(found.alias("old"), new.alias("new")), lambda m: m["old"].rlike(rf"^{TITLE}")), lambda m: F.arrays_zip(
        words(m["old"]).alias("old"), words(m["new"]).alias("new"))))

    def replace(done: Column, pair: Column) -> Column:
        alone = F.concat(F.lit(r"(?<![\p{L}\p{N}])\Q"), pair["old"], F.lit(r"\E(?![\p{L}\p{N}])"))
        return F.struct(F.regexp_replace(done["text"], alone, pair["new"]).alias("text"), (done["n"] + F.regexp_count(done["text"], alone)).alias("n"))

    return F.aggregate(F.array_distinct(pairs), F.struct(text.alias("text"), F.lit(0).alias("n")), replace)


def _redrawn(texts: DataFrame, key: str) -> DataFrame:
    """Values whose first surrogate was taken, and how often they drew again, until no two share one."""
    spark = texts.sparkSession
    found = texts.select(F.explode(_mentions("text")).alias("mention")).distinct()
    values = found.select(F.explode(_values(F.col("mention"), _kind(F.col("mention")))).alias("v")).select("v.*").distinct()
    new = _surrogate(F.col("kind"), F.col("value"), F.col("draws"), key).alias("new")
    table = values.withColumn("draws", F.lit(0))
    while True:
        path = fresh_dir(spark, "surrogates")
        table.select("kind", "value", "draws", new).write.parquet(path)
        table = spark.read.schema("kind string, value string, draws int, new string").parquet(path)
        owners = table.groupBy("kind", "new").agg(F.min(F.struct("draws", "value"))["value"].alias("owner"))
        real = table.select("kind", F.col("value").alias("new"), F.lit(True).alias("real"))
        judged = table.join(owners, ["kind", "new"]).join(real, ["kind", "new"], "left")
        taken = (F.col("owner") != F.col("value")) | F.col("real").isNotNull()
        path = fresh_dir(spark, "surrogate-clashes")
        judged.filter(taken).select("kind", "value", F.lit(1).alias("more")).write.parquet(path)
        clashes = spark.read.schema("kind string, value string, more int").parquet(path)
        if clashes.isEmpty():
            return table.filter("draws > 0").select("kind", "value", "draws")
        table = table.join(clashes, ["kind", "value"], "left").select("kind", "value", (F.col("draws") + F.coalesce("more", F.lit(0))).alias("draws"))


def replace_personal_data(docs: DataFrame, key: str, text_col: str = "text", count_col: str = "n_replaced") -> DataFrame:
    """``docs`` with surrogates in ``text_col`` and the number of replaced mentions in ``count_col``.

    ``key`` is the secret that surrogates are drawn from; another key gives
    other surrogates. A null text stays null and counts 0. ``count_col``
    replaces an input column of that name; all other columns are unchanged.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col(text_col).alias("text"))
    redrawn = _redrawn(texts, key)
    none = F.create_map().cast("map<string,int>")
    rows = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != count_col]).alias("doc"), F.col(text_col).alias("text"))
    if redrawn.isEmpty():
        rows = rows.withColumn("redrawn", none)
    else:
        mentions = texts.select(F.xxhash64("text").alias("place"), F.explode(_mentions("text")).alias("mention"))
        values = mentions.select("place", F.explode(_values(F.col("mention"), _kind(F.col("mention")))).alias("v")).select("place", "v.*").distinct()
        path = fresh_dir(spark, "redrawn-values")
        values.join(redrawn, ["kind", "value"]).groupBy("place").agg(
            F.map_from_entries(F.collect_list(F.struct(F.concat_ws(":", "kind", "value"), "draws"))).alias("redrawn")
        ).write.parquet(path)
        looked_up = spark.read.schema("place long, redrawn map<string,int>").parquet(path)
        rows = rows.withColumn("place", F.xxhash64("text")).join(looked_up, "place", "left").withColumn("redrawn", F.coalesce("redrawn", none))
    rows = rows.withColumn("found", _mentions("text"))
    rows = rows.withColumn("replaced", F.transform("found", lambda m: _replacement(m, F.col("redrawn"), key)))
    text = F.array_join(F.zip_with(F.split("text", ANY, -1), F.concat("replaced", F.array(F.lit(""))), lambda a, b: F.concat(a, b)), "")
    rows = rows.withColumn("again", F.when(F.size("found") > 0, _names_again(text, F.col("found"), F.col("replaced"))))
    rows = rows.withColumn("new", F.when(F.size("found") > 0, F.col("again.text")).otherwise(F.col("text")))
    columns = [F.col("new").alias(c) if c == text_col else F.col(f"doc.`{c}`").alias(c) for c in docs.columns if c != count_col]
    return rows.select(*columns, F.when(F.col("text").isNull(), 0).otherwise(F.size("found") + F.coalesce("again.n", F.lit(0))).alias(count_col))
