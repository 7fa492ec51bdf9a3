"""Replacing personal data by surrogates of the same type, form, script and gender.

Every detected entity gets a surrogate computed from a secret key and the
entity itself, so one person or address has one surrogate everywhere.  All
distinct entities are then compared: an entity whose surrogate another one has
too, or that is itself a real value of the corpus, draws again until all are
distinct.  Where a text names a person in full, later mentions by one name get
the matching part of the surrogate.  Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from ..session import shared_dir
from .common import read_table

EMAIL = r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@[\p{L}\p{N}-]{1,63}(?:\.[\p{L}\p{N}-]{1,63})+"
PHONE = r"\+\d{1,3}[ .-]?(?:\(\d{1,4}\)|\d{1,4})(?:[ .-]?\d{2,4}){2,4}(?!\d)"
ADDRESS = r"(?:(?:25[0-5]|2[0-4]\d|1?\d?\d)\.){3}(?:25[0-5]|2[0-4]\d|1?\d?\d)(?![\p{L}\p{N}]|\.\d)"
SECRET = r"(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![\p{L}\p{N}])"
CARD = r"\d(?:[ -]?\d){12,18}(?![\p{L}\p{N}])"
#: Numbers without a country code: an area code in brackets, one that starts with 0, or groups of 3, 3 and 4 digits.
NATIONAL = (r"(?:\(\d{2,5}\) ?\d{3,4}[ -]?\d{3,4}|0\d{2,4}[ /-]\d{3,4}[ -]?\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4})"
            r"(?![ .-]?\d|\p{L})")
#: Access keys with a fixed beginning.
ACCESS_KEY = r"(?:A[KS]IA[0-9A-Z]{16}|gh[pousr]_[0-9A-Za-z]{36})(?![\p{L}\p{N}])"
#: Given names by script and gender: they tell a name from other capitalised words, and serve as surrogates.
GIVEN_NAMES = {
    ("latin", "f"): "aisha alice anna barbara carla carmen caroline claire clara elena elisabeth elizabeth emily emma eva "
                    "fatima greta hannah helen ingrid isabel jane jennifer jessica julia karen karin laura linda lisa "
                    "lucia maria marie martha mary monika nina olivia paula petra rosa sarah sofia sophie susan teresa "
                    "ursula",
    ("latin", "m"): "adam ahmed albert alexander ali andreas andrew anthony antonio arthur brian carlos charles christian "
                    "daniel david diego edward felix francisco frank george hans henry hugo ivan jacques james jean "
                    "john jorge josé joseph juan karl kevin louis luis manuel marco mark martin matthew michael miguel "
                    "mohammed oliver omar oscar paul pedro peter philip pierre richard robert simon stefan steven "
                    "thomas victor walter william",
    ("cyrillic", "f"): "анна вера галина елена ирина мария наталья ольга светлана татьяна",
    ("cyrillic", "m"): "алексей андрей борис виктор дмитрий иван михаил николай павел сергей",
}
GIVEN = [n for names in GIVEN_NAMES.values() for n in names.split()]
#: Small words between given name and surname.
PARTICLES = "van von der den de del della di da dos la le ter zu bin el al".split()
#: A capitalised word, also one such as McDonald, O'Brien or Anna-Lena.
CAPITALISED = r"(?:\p{Lu}\p{Ll}*['’-]?){0,3}\p{Lu}\p{Ll}+"
#: One or more given names, perhaps with initials and small words, and a surname.
NAME = (rf"(?:(?:(?:{'|'.join(map(str.title, GIVEN))})(?:-\p{{Lu}}\p{{Ll}}+)? )+(?:\p{{Lu}}\. ){{0,3}}"
        rf"(?:(?:{'|'.join(PARTICLES)}) ){{0,3}}{CAPITALISED}|"
        rf"(?:(?:{'|'.join(map(str.upper, GIVEN))}) )+\p{{Lu}}{{2,}})(?![\p{{L}}\p{{N}}])")
#: A capitalised word, which may be one name of a person whom the text names in full elsewhere.
SINGLE = rf"(?:{CAPITALISED}|\p{{Lu}}{{2,}})(?![\p{{L}}\p{{N}}])"
#: An entity starts where a word does.
ENTITY = r"(?<![\p{L}\p{N}])(?:" + "|".join([EMAIL, PHONE, ADDRESS, SECRET, CARD, NATIONAL, ACCESS_KEY, NAME]) + ")"
ENTITY_OR_SINGLE = ENTITY[:-1] + f"|{SINGLE})"

SYLLABLES = {"latin": "ba de fi go ka le mi no pa re si to va we ri lo".split(),
             "cyrillic": "ба де фи го ка ле ми но па ре си то ва зе ри ло".split()}
SURNAME_ENDS = {("latin", "f"): "n", ("latin", "m"): "n", ("cyrillic", "f"): "ва", ("cyrillic", "m"): "в"}

#: Draws after which the search for a free surrogate is given up with an error.
MAX_DRAWS = 40
DIGITS = "[^0-9]"


def kind(mention: Column) -> Column:
    """Type of an entity as found in a text; null for capitalised words that are not a name."""
    given = F.lower(F.regexp_extract(mention, r"^\p{L}+", 0))
    name = None
    for (script, gender), names in GIVEN_NAMES.items():
        found = given.isin(names.split())
        name = (F if name is None else name).when(found, f"name/{script}/{gender}")
    return (F.when(mention.contains("@"), "email").when(mention.rlike("^[+(]"), "phone")
            .when(mention.rlike(rf"^{ADDRESS}$"), "address").when(mention.rlike("^[0-9a-fA-F]{32,}$"), "secret")
            .when(mention.rlike(f"^{ACCESS_KEY}$"), "key").when(mention.rlike(f"^{NATIONAL}$"), "phone")
            .when(mention.rlike("^[0-9]"), "card").otherwise(F.when(mention.contains(" "), name)))


def normal(mention: Column, kind: Column) -> Column:
    """The form under which different spellings of an entity are one: without case and separators."""
    return F.when(kind.isin("phone", "card"), F.regexp_replace(mention, DIGITS, "")).otherwise(F.lower(mention))


def _digits(hashed: Column) -> Column:
    return F.translate(hashed, "abcdef", "012345")


def _spelled(hashed: Column, n: Column, script: str) -> Column:
    """The first ``n`` hexadecimal digits as syllables."""
    syllables = F.array(*map(F.lit, SYLLABLES[script]))
    return F.array_join(F.transform(F.sequence(F.lit(1), n), lambda i: syllables[
        F.conv(F.substring(hashed, i, F.lit(1)), 16, 10).cast("int")]), "")


def surrogate(kind: Column, normal: Column, draw: Column, key: str) -> Column:
    """The normal form of an entity's surrogate at its ``draw``-th attempt."""

    def hashed(*parts: Column) -> Column:
        return F.sha2(F.concat_ws("|", F.lit(key), kind, *parts), 256)

    own = hashed(normal, draw.cast("string"))
    n = F.length(normal)
    local, domain = F.substring_index(normal, "@", 1), F.substring_index(normal, "@", -1)

    def like(i: Column) -> Column:
        c, h = F.substring(local, i, F.lit(1)), F.substring(own, i, F.lit(1))
        return (F.when(c.rlike("[0-9]"), _digits(h))
                .when(c.rlike(r"\p{L}"), F.translate(h, "0123456789abcdef", "ghijklmnopqrstuv")).otherwise(c))

    # Short addresses leave little choice, so later draws add characters.
    more = F.when(draw > 0, F.concat(F.lit("-"), F.substring(F.reverse(own), F.lit(1), draw + 1))).otherwise("")
    email = F.concat(F.array_join(F.transform(F.sequence(F.lit(1), F.length(local)), like), ""), more,
                     F.lit("@m"), F.substring(F.sha2(F.concat_ws("|", F.lit(key), domain), 256), 1, 8), F.lit(".example.org"))

    def octet(i: int) -> Column:
        return F.conv(F.substring(own, 2 * i + 1, 2), 16, 10).cast("int")

    address = F.concat_ws(".", (octet(0) % 223 + 1).cast("string"), *[octet(i).cast("string") for i in (1, 2, 3)])
    # A family keeps one surname; only a clash gives a person another.
    surname = F.substring_index(normal, " ", -1)
    family = F.when(draw == 0, F.sha2(F.concat_ws("|", F.lit(key), surname), 256)).otherwise(own)
    name = None
    for (script, gender), names in GIVEN_NAMES.items():
        given = F.array(*map(F.lit, names.split()))[F.conv(F.substring(own, 1, 6), 16, 10).cast("int") % len(names.split())]
        value = F.concat(given, F.lit(" "), _spelled(family, draw + 4, script), F.lit(SURNAME_ENDS[script, gender]))
        name = (F if name is None else name).when(kind == f"name/{script}/{gender}", value)
    return (F.when(kind == "email", email).when(kind == "address", address)
            .when(kind == "phone", F.concat(F.substring(normal, 1, 1), F.substring(_digits(own), F.lit(1), n - 1)))
            .when(kind == "card", F.substring(_digits(own), F.lit(1), n))
            .when(kind == "key", F.concat(F.substring(normal, 1, 4), F.substring(own, F.lit(1), n - 4)))
            .when(kind == "secret", F.substring(own, F.lit(1), n)).otherwise(name))


def written_like(mention: Column, kind: Column, surrogate: Column) -> Column:
    """A surrogate in the mention's form: its separators, capitals or title case."""
    def digit(i: Column) -> Column:
        c = F.substring(mention, i, F.lit(1))
        at = F.length(F.regexp_replace(F.substring(mention, F.lit(1), i), DIGITS, ""))
        return F.when(c.rlike("[0-9]"), F.substring(surrogate, at, F.lit(1))).otherwise(c)

    return (F.when(kind.isin("phone", "card"), F.array_join(F.transform(F.sequence(F.lit(1), F.length(mention)), digit), ""))
            .when((mention == F.upper(mention)) & (kind != "address"), F.upper(surrogate))
            .when(kind.startswith("name"), F.initcap(surrogate)).otherwise(surrogate))


def distinct_surrogates(entities: DataFrame, key: str) -> DataFrame:
    """``kind``, ``normal`` and a ``surrogate`` for each distinct entity, no two alike and none a real value."""
    real = entities.select("kind", F.col("normal").alias("surrogate"), F.lit(True).alias("real"))
    now = entities.withColumn("draw", F.lit(0))
    order = Window.partitionBy("kind", "surrogate").orderBy("draw", "normal")
    for _ in range(MAX_DRAWS):
        drawn = now.withColumn("surrogate", surrogate(F.col("kind"), F.col("normal"), F.col("draw"), key))
        checked = (drawn.join(real, ["kind", "surrogate"], "left")
                   .withColumn("clash", F.col("real").isNotNull() | (F.row_number().over(order) > 1)).checkpoint())
        if checked.where("clash").isEmpty():
            return checked.select("kind", "normal", "surrogate")
        now = checked.select("kind", "normal", (F.col("draw") + F.col("clash").cast("int")).alias("draw"))
    raise ValueError(f"no free surrogates after {MAX_DRAWS} draws")


def pseudonymize(docs: DataFrame, key: str) -> DataFrame:
    """``row`` (a struct of all columns of ``docs``), ``text`` with surrogates and ``n_replaced`` mentions.

    Null and empty texts stay as they are.  Repeated rows get equal results; an
    empty table gives an empty result.
    """
    shared_dir(docs.sparkSession)
    mentions = F.regexp_extract_all("text", F.lit(ENTITY), F.lit(0))
    key_of_doc = F.xxhash64("doc_id", "text").alias("doc")
    links = (docs.select(key_of_doc, F.explode(mentions).alias("mention"))
             .select("doc", kind(F.col("mention")).alias("kind"), "mention").where("kind IS NOT NULL")
             .select("doc", "kind", normal(F.col("mention"), F.col("kind")).alias("normal")).distinct().checkpoint())
    surrogates = distinct_surrogates(links.select("kind", "normal").distinct(), key)
    whole = F.array(F.struct(F.concat_ws("|", "kind", "normal").alias("key"), F.col("surrogate").alias("value")))
    words = F.split("normal", " ")
    singles = F.transform(F.filter(words, lambda w: ~w.isin(PARTICLES)), lambda w: F.struct(
        F.concat(F.lit("single|"), w).alias("key"),
        F.split("surrogate", " ")[F.when(w == F.element_at(words, -1), 1).otherwise(0)].alias("value")))
    entries = F.when(F.col("kind").startswith("name"), F.concat(whole, singles)).otherwise(whole)
    # One map per document, of its own entities only; texts without one are not searched again.
    # Of two people who share a name, the first surrogate stands for it.
    of_doc = (links.join(surrogates, ["kind", "normal"]).select("doc", F.explode(entries).alias("e"))
              .groupBy("doc", "e.key").agg(F.min("e.value").alias("value")).groupBy("doc")
              .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("map")))
    mentions = F.regexp_extract_all("text", F.lit(ENTITY_OR_SINGLE), F.lit(0))

    def known(m: Column) -> Column:
        return F.coalesce(F.col("map")[F.concat_ws("|", kind(m), normal(m, kind(m)))],
                          F.col("map")[F.concat(F.lit("single|"), F.lower(m))])

    def rewritten(m: Column) -> Column:
        return F.coalesce(written_like(m, F.coalesce(kind(m), F.lit("name")), known(m)), m)

    # Between the mentions lies the rest of the text, one part more than there are mentions.
    parts = F.zip_with(F.split("text", ENTITY_OR_SINGLE, -1), F.transform(mentions, rewritten),
                       lambda rest, mention: F.concat(rest, F.coalesce(mention, F.lit(""))))
    return (docs.select(F.struct("*").alias("row"), "text", key_of_doc).join(of_doc, "doc", "left")
            .select("row", F.when(F.col("map").isNull(), F.col("text")).otherwise(F.array_join(parts, "")).alias("text"),
                    F.when(F.col("map").isNull(), 0).otherwise(
                        F.size(F.filter(mentions, lambda m: known(m).isNotNull()))).alias("n_replaced")))


def documents_with_surrogates(spark: SparkSession, source_dir: str, key: str = "surrogate-key") -> DataFrame:
    """Every document with personal data replaced; give your own secret ``key``, and the same one to keep surrogates."""
    return pseudonymize(read_table(spark, source_dir, "documents"), key).select("row.doc_id", "text", "n_replaced")
