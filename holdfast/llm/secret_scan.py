"""Secrets in texts, told apart by how many owners share them.

Patterns find candidates in each text.  The hashes of their values are counted
over the distinct texts of the corpus by repositories and owners.  A value that
many of both have is an example that people copy; any other looks live, also one
that a few texts quote.  Strings that merely look random are reported only if they
look live.

Everything runs on DataFrame functions.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from holdfast.session import materialize
from holdfast.sources.tables import read_table

#: An assignment such as ``api_key = "..."``; group 2 is the value.
ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ASSIGN_LENGTH = 12
#: An access key of 18 characters or more, and a hexadecimal run of 16 or more.
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
#: Runs that may be random strings: whole ones, those between slashes, and those of letters and digits only.
RANDOM = ["[A-Za-z0-9+/_-]{20,}", "[A-Za-z0-9+_-]{20,}", "[A-Za-z0-9]{20,}"]
SEPARATOR = "[+/_-]"
#: A plain word between separators, as in paths, slugs and file names.
WORD_APART = "(?:^|[+/_-])(?:[A-Z]?[a-z]{3,}|[A-Z]{3,})(?:[+/_-]|$)"
#: Where letters meet digits, or a capital follows a small letter without starting a word.
JOIN = "(?<=[a-z])(?=[A-Z](?![a-z]{2}))|(?<=[A-Za-z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])"
#: A random string has at least one join, beyond its separators, in so many characters.
JOIN_EVERY = 7
KINDS = ["assign", "access", "hex", "random"]

#: Values in more repositories and with more owners than these are widely copied examples.
LIVE_REPOSITORIES = 9
LIVE_OWNERS = 4

#: What a hexadecimal run follows if it is a secret; numbers, digests and commit hashes stand alone.
NAMED = r"(?i)(?:key|secret|token|passw(?:or)?d|credentials?|signature)[^A-Za-z0-9\n]{1,8}(?:is[^A-Za-z0-9\n]{1,4})?\z"

SPAN = "struct<start:int,rank:int,kind:string,end:int,value:bigint,named:boolean>"
MASK = "<secret>"


def _looks_random(value: Column) -> Column:
    """Whether kinds of characters mix throughout, unlike in words, names and paths."""
    joins = F.regexp_count(value, F.lit(JOIN)) - F.regexp_count(value, F.lit(SEPARATOR))
    return value.rlike("[0-9]") & ~value.rlike(WORD_APART) & (joins * JOIN_EVERY >= F.length(value))


def _spans(text: Column, kind: str, pattern: str, group: int = 0) -> Column:
    """All leftmost, non-overlapping matches with their places, counted in characters.

    Splitting a text by the pattern gives what lies between the matches, so
    lengths add up to each match's start.
    """
    whole = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(pattern), F.lit(group)) if group else whole
    parts = F.arrays_zip(whole.alias("whole"), value.alias("value"), F.slice(F.split(text, pattern, -1), 1, F.size(whole)).alias("before"))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("found"))

    def add(state: Column, part: Column) -> Column:
        at = state["at"] + F.length(part["before"])
        end = at + F.length(part["whole"])
        span = F.struct(
            at.alias("start"),
            F.lit(KINDS.index(kind)).alias("rank"),
            F.lit(kind).alias("kind"),
            end.alias("end"),
            F.xxhash64(part["value"]).alias("value"),
            (F.right(part["before"], F.lit(40)).rlike(NAMED) if kind == "hex" else F.lit(True)).alias("named"),
        )
        keep = F.length(part["value"]) >= ASSIGN_LENGTH if kind == "assign" else F.lit(True)
        if kind == "random":
            keep = _looks_random(part["value"])
        return F.struct(end.alias("at"), F.when(keep, F.concat(state["found"], F.array(span))).otherwise(state["found"]).alias("found"))

    found = F.aggregate(parts, start, add, lambda state: state["found"])
    return F.when(text.rlike(pattern), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_secrets(
    docs: DataFrame,
    text_column: str = "text",
    repository_column: str = "doc_id",
    owner_column: str = "source",
    keep: tuple[str, ...] = ("doc_id",),
    live_owners: int = LIVE_OWNERS,
    live_repositories: int = LIVE_REPOSITORIES,
) -> DataFrame:
    """The ``keep`` columns of each row and ``secrets``, its spans in order of start, then kind.

    Each span has ``kind``, ``start``, ``end`` (exclusive, in characters),
    ``repositories`` and ``owners`` (how many have the value anywhere in ``docs``)
    and ``live`` (unless more than ``live_owners`` and more than ``live_repositories``
    do; a hexadecimal run also needs a name such as ``key`` before it).  Exact copies of a text count once, for the first of their owners.  Spans of
    kind ``random`` are there only if live and if they overlap no other span.

    A null or empty text has no spans.  Rows without an owner, or without a
    repository, count as one more owner or repository.  Repeated rows each get
    their result.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    base = F.concat(_spans(text, "assign", ASSIGN, 2), _spans(text, "access", ACCESS), _spans(text, "hex", HEX))
    found = docs.select(
        F.struct(*keep).alias("kept"),
        F.col(repository_column).cast("string").alias("repository"),
        F.col(owner_column).cast("string").alias("owner"),
        F.xxhash64(text).alias("copy"),
        base.alias("spans"),
        *[_spans(text, "random", pattern).alias(f"random{k}") for k, pattern in enumerate(RANDOM)],
    )
    for k in range(len(RANDOM)):
        apart = F.filter(f"random{k}", lambda r: ~F.exists("spans", lambda b: (b["start"] < r["end"]) & (b["end"] > r["start"])))
        found = found.withColumn("spans", F.concat("spans", apart)).drop(f"random{k}")
    found = materialize(found.withColumn("row", F.monotonically_increasing_id()), "secrets")

    spans = found.select("row", "repository", "owner", "copy", F.explode("spans").alias("span"))
    texts = spans.groupBy(F.col("span.value").alias("value"), "copy").agg(F.min(F.struct("owner", "repository")).alias("first"))
    values = texts.select("value", "first.*").distinct()
    owners = values.groupBy("value", "owner").agg(F.count("*").alias("repositories"))
    shared = owners.groupBy("value").agg(F.sum("repositories").alias("repositories"), F.count("*").alias("owners"))

    judged = spans.select("row", "span.*").join(shared, "value").withColumn("live", F.col("named") & ((F.col("owners") <= live_owners) | (F.col("repositories") <= live_repositories)))
    judged = judged.where("kind <> 'random' or live")
    each = F.struct("start", "rank", "kind", "end", "repositories", "owners", "live")
    judged = judged.groupBy("row").agg(F.sort_array(F.collect_list(each)).alias("secrets"))
    none = F.array().cast(judged.schema["secrets"].dataType)
    return found.select("row", "kept").join(judged, "row", "left").select("kept.*", F.coalesce("secrets", none).alias("secrets"))


def mask_secrets(text: Column, secrets: Column) -> Column:
    """The text with MASK in place of each live secret; overlapping ones share a mask."""
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))

    def step(state: Column, span: Column) -> Column:
        before = F.substr(text, state["at"] + 1, F.greatest(F.lit(0), span["start"] - state["at"]))
        more = F.when(span["start"] >= state["at"], F.concat(state["done"], before, F.lit(MASK))).otherwise(state["done"])
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), more.alias("done"))

    def finish(state: Column) -> Column:
        return F.concat(state["done"], F.substr(text, state["at"] + 1))

    live = F.filter(secrets, lambda s: s["live"])
    return F.when(F.size(live) > 0, F.aggregate(live, start, step, finish)).otherwise(text)


def _places(secrets: Column) -> Column:
    return F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def scan_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document by kind, with all their places."""
    found = find_secrets(read_table(spark, folder, "documents"))
    base = F.filter("secrets", lambda s: s["kind"] != "random")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_places(base).cast("binary"), 256).alias("base_sha256"),
        _places(F.col("secrets")).alias("spans"),
        F.size(F.filter("secrets", lambda s: s["live"])).cast("long").alias("n_live"),
    )
