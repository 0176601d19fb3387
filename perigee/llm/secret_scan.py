"""Find credentials in whole texts, natively in Spark SQL.

Two kinds of evidence give spans (code points, end exclusive):

* Fixed shapes: assignments of a password, token or key (``assign``), access key
  ids (``access``) and long hexadecimal runs (``hex``).
* Randomness (``entropy``): a window slides over every long candidate string. The
  count of each character in the window is kept up to date as one enters and one
  leaves, which gives the window's Shannon entropy in each step. A string is
  reported if its most random window passes the limit for the character class
  of the string and no allow-list pattern matches it.

Everything happens within a row, so there is no shuffle and no skew. Regular
expressions give no positions for all matches, so positions are added up from
the lengths of the matches and of the texts between them.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?[A-Za-z0-9+/_.=-]+"""
ASSIGN_VALUE = r"""(?i)^(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)$"""
VALUE_LENGTH = 8
ACCESS = r"AKIA[A-Z0-9]{12,}"
HEX = r"[0-9a-f]{32,}"
#: Strings long enough to judge; they need a digit and a letter to be more than a long word.
CANDIDATE = r"[A-Za-z0-9+/_=-]{20,}"
KINDS = ("assign", "access", "hex", "entropy")

WINDOW = 20
#: Windows judged together in a long string.
PIECE = 64
#: Least bits per character of a window of 20, by the characters of the whole string.
MIN_BITS = {"hex": 3.2, "alphanumeric": 3.7, "base64": 3.9}
#: Harmless strings: placeholders, UUIDs and file or web paths made of plain words. Placeholder words
#: count only in the value, behind the last "=" or "/" that is not its padding, not in a name or path before it.
ALLOWED = (
    r"(?i)^(?:.*[=/](?=[^=]))?+.*?(?:example|sample|placeholder|changeme|dummy|xxxx)",
    r"(?i)^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    r"^[/_=+-]*(?:(?:[A-Za-z]?[a-z]*|[A-Z]+|[0-9]{1,4})[/_=+-]+)+(?:[A-Za-z]?[a-z]*|[A-Z]+|[0-9]{1,4})$",
)

SPAN = "struct<start:bigint,end:bigint,rank:int,kind:string,match:string>"


#: Entries folded into one list before it joins the lists of those before.
FOLDED_TOGETHER = 256


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _parts(items: Column) -> Column:
    """A list that is not empty, cut into short ones."""
    return F.transform(F.sequence(F.lit(0), F.floor((F.size(items) - 1) / FOLDED_TOGETHER).cast("int")),
                       lambda i: F.slice(items, i * FOLDED_TOGETHER + 1, FOLDED_TOGETHER))


def _running(items: Column, step: Callable[[Column, Column], tuple[Column, Column]], kind: str) -> Column:
    """An entry of type ``kind`` for every item, each knowing the position reached before it.

    ``step(at, item)`` gives the next position and the entry. A fold copies its list at every item, so
    entries are gathered in short lists first: time stays near linear for very many items.
    """
    def fold(start: Column, part: Column) -> Column:
        def add(acc: Column, item: Column) -> Column:
            at, entry = step(acc["at"], item)
            return F.struct(at.cast("bigint").alias("at"), F.concat(acc["out"], F.array(entry)).alias("out"))
        return F.aggregate(part, F.struct(start.alias("at"), F.expr(f"cast(array() as array<{kind}>)").alias("out")), add)

    whole = lambda own: F.flatten(F.aggregate(
        _parts(own), F.struct(F.lit(0).cast("bigint").alias("at"), F.expr(f"cast(array() as array<array<{kind}>>)").alias("out")),
        lambda acc, part: _let(fold(acc["at"], part), lambda new: F.struct(
            new["at"].alias("at"), F.concat(acc["out"], F.array(new["out"])).alias("out"))), lambda acc: acc["out"]))
    return _let(items, lambda own: F.when(F.size(own) > 0, whole(own)).otherwise(F.expr(f"cast(array() as array<{kind}>)")))


def _spans(text: Column, pattern: str, kind: str) -> Column:
    """Places of all matches, leftmost first and without overlap."""
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    pieces = F.zip_with(matches, F.slice(between, 1, F.size(matches)), lambda m, b: F.struct(m.alias("m"), F.length(b).alias("gap")))

    def place(at: Column, piece: Column) -> tuple[Column, Column]:
        end = at + piece["gap"] + F.length(piece["m"])
        return end, F.struct((at + piece["gap"]).cast("bigint").alias("start"), end.cast("bigint").alias("end"),
                             F.lit(KINDS.index(kind)).alias("rank"), F.lit(kind).alias("kind"), piece["m"].alias("match"))

    return F.when(text.rlike(pattern), _running(pieces, place, SPAN)).otherwise(F.expr(f"cast(array() as array<{SPAN}>)"))


def _surprise(count: Column) -> Column:
    """count * log2(count), a character's share in the entropy sum; 0 for none."""
    return F.when(count > 1, count * F.log2(count)).otherwise(F.lit(0.0))


def window_entropy(string: Column, window: int = WINDOW) -> Column:
    """Highest Shannon entropy (bits per character) of any ``window`` neighbouring characters.

    With n(c) the count of c in a window of w characters, the entropy is
    log2(w) - sum(n(c) log2 n(c)) / w. One step changes two counts, so the sum
    changes by two terms. A string shorter than the window gives null.
    """
    def lowest(codes: Column, known: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            moved = F.struct(F.get(codes, i).alias("enters"), F.when(i >= window, F.get(codes, i - window)).otherwise(-1).alias("leaves"))
            return _let(moved, lambda m: counted(acc, i, m["enters"], m["leaves"]))

        def counted(acc: Column, i: Column, enters: Column, leaves: Column) -> Column:
            n_in = F.get(acc["counts"], enters)
            kept = F.when(leaves >= 0, F.get(acc["counts"], leaves)).otherwise(F.lit(1))
            total = F.when(enters == leaves, acc["total"]).otherwise(
                acc["total"] + _surprise(n_in + 1) - _surprise(n_in) + _surprise(kept - 1) - _surprise(kept))
            counts = F.when(enters == leaves, acc["counts"]).otherwise(
                F.transform(acc["counts"], lambda n, c: F.when(c == enters, n + 1).when(c == leaves, n - 1).otherwise(n)))
            return _let(total, lambda t: F.struct(counts.alias("counts"), t.alias("total"), F.when(
                i >= window - 1, F.least(acc["lowest"], t)).otherwise(acc["lowest"]).alias("lowest")))

        start = F.struct(F.transform(known, lambda c: F.lit(0)).alias("counts"), F.lit(0.0).alias("total"), F.lit(float("inf")).alias("lowest"))
        return F.aggregate(F.sequence(F.lit(0), F.size(codes) - 1), start, step, lambda acc: acc["lowest"])

    bits = _let(F.split(string, ""), lambda characters: _let(F.array_distinct(characters), lambda known: _let(
        F.transform(characters, lambda c: F.array_position(known, c).cast("int") - 1), lambda codes: lowest(codes, known))))
    return F.when(F.length(string) >= window, F.log2(F.lit(float(window))) - bits / window)


def has_random_window(string: Column, least_bits: Column, window: int = WINDOW) -> Column:
    """Whether any ``window`` neighbouring characters have at least ``least_bits`` of entropy.

    The string is cut into pieces that overlap by a window less one, so every window lies in one. The
    search ends at the first that is random enough, and passes over pieces with too few different characters.
    """
    def random(piece: Column) -> Column:
        different = F.size(F.array_distinct(F.split(piece, ""))).cast("double")
        return F.when(F.log2(different) >= least_bits, window_entropy(piece, window) >= least_bits).otherwise(F.lit(False))

    pieces = F.regexp_extract_all(string, F.lit(f"(?s)(?=(.{{{window},{PIECE + window - 1}}})).{{1,{PIECE}}}"), F.lit(1))
    return F.coalesce(F.exists(pieces, random), F.lit(False))


def _is_random(string: Column, allowed: tuple[str, ...]) -> Column:
    limit = (F.when(string.rlike("^(?:[0-9a-f]+|[0-9A-F]+)$"), MIN_BITS["hex"])
             .when(string.rlike("^[A-Za-z0-9]+$"), MIN_BITS["alphanumeric"]).otherwise(MIN_BITS["base64"]))
    mixed = string.rlike("[0-9]") & string.rlike("[A-Za-z]")
    harmless = F.lit(False)
    for pattern in allowed:
        harmless = harmless | string.rlike(pattern)
    return F.when(mixed & ~harmless, has_random_window(string, limit)).otherwise(F.lit(False))


def find_secrets(docs: DataFrame, text_col: str = "text", into: str = "secrets",
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Add a column of spans ``{start, end, rank, kind, match}`` ordered by start, then kind.

    All other columns stay, whatever their names; a column named like ``into`` is
    replaced. A null or empty text has no spans. Spans of different kinds may
    overlap; the allow-list applies to ``entropy`` alone.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    value = lambda s: F.length(F.regexp_extract(s["match"], ASSIGN_VALUE, 1)) >= VALUE_LENGTH
    found = F.concat(
        F.filter(_spans(text, ASSIGN, "assign"), value),
        _spans(text, ACCESS, "access"), _spans(text, HEX, "hex"),
        F.filter(_spans(text, CANDIDATE, "entropy"), lambda s: _is_random(s["match"], allowed)))
    return docs.withColumn(into, F.array_sort(found))


def redact(text: Column, secrets: Column, mark: str = "[secret]") -> Column:
    """The text with every span, or run of overlapping spans, replaced by ``mark``."""
    span = lambda start, end, mark: F.struct(start.cast("bigint").alias("start"), end.cast("bigint").alias("end"), F.lit(mark).alias("mark"))
    length = F.length(text)
    items = F.concat(F.transform(secrets, lambda s: span(s["start"], s["end"], mark)), F.array(span(length, length, "")))

    def gap(at: Column, item: Column) -> tuple[Column, Column]:
        """What stays before a span; nothing, and no mark, if the span overlaps the one before."""
        inside = item["start"] < at
        return F.greatest(at, item["end"]), F.struct(
            at.alias("start"), F.greatest(at, item["start"]).alias("end"), F.when(inside, "").otherwise(item["mark"]).alias("mark"))

    def joined(part: Column) -> Column:
        """The pieces of one part, cut from its own stretch of the text, as finding a place takes time up to it."""
        first = F.get(part, F.lit(0))["start"]
        stretch = F.substring(text, first + 1, F.element_at(part, -1)["end"] - first)
        return _let(stretch, lambda own: F.array_join(F.transform(part, lambda g: F.concat(
            F.substring(own, g["start"] - first + 1, g["end"] - g["start"]), g["mark"])), ""))

    whole = _let(_running(items, gap, "struct<start:bigint,end:bigint,mark:string>"),
                 lambda gaps: F.array_join(F.transform(_parts(gaps), joined), ""))
    return F.when(F.size(secrets) > 0, whole).otherwise(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_by_document(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents: counts of each fixed shape, a digest of their places, and all places."""
    docs = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    shaped = F.filter("secrets", lambda s: s["kind"] != "entropy")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return docs.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS], F.sha2(_listed(shaped), 256).alias("base_sha256"),
        _listed(F.col("secrets")).alias("spans"))
