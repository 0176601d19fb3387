"""Judge documents by text rules and by how often their host breaks them, natively in Spark SQL.

Every text is measured within its own row. A document that is too short or repeats itself
fails by itself. The others depend on their host: for every rule the hosts' failures are
counted, and each host's rate is drawn towards the rate of all documents, the more the fewer
documents it has and the more alike hosts are (the mean of a beta distribution whose
parameters come from the counts of all hosts). A host is dropped if documents from it
mostly break some rule even so.

Only counts per host are shuffled, after adding them up within each task, so a host that
holds most documents costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from perigee.plans.sizing import broadcast_if_small
from perigee.plans.workspace import cut_lineage

SPACE = r"[\x20\x09-\x0D]"
SYMBOLS = r"[#*$%&|<>]"
WINDOW = 3
LEAST_WORDS = 50
MOST_REPEATED = 50  # percent of words
#: A host is dropped if its drawn-in failure rate for any rule is above this.
MOST_FAILING = 0.5
#: Host names sent to every executor, a few hundred bytes each at most; more are joined by shuffle.
BROADCAST_HOSTS = 100_000

MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


#: Low bits of a sorted key that hold a window's place; the rest hold bits of its hash.
PLACE_BITS = 24


def repeated_words(words: Column, window: int = WINDOW) -> Column:
    """Words that lie in a window of neighbouring words which occurs at least twice in the text.

    Windows are sorted by hash, so equal ones are neighbours; the places of those then add up
    to the words they cover. Time grows with n log n, whatever repeats. If two different
    windows share a hash, or the text is too long for the keys, the windows' texts are sorted.
    """
    prefix = lambda key: F.shiftright(key, PLACE_BITS)
    place = lambda key: key.bitwiseAND(2**PLACE_BITS - 1).cast("int")

    def alike(ordered: Column, same) -> Column:
        """Entries equal to one beside them."""
        return F.filter(ordered, lambda x, i: F.coalesce(same(x, F.get(ordered, i - 1)), F.lit(False))
                        | F.coalesce(same(x, F.get(ordered, i + 1)), F.lit(False)))

    def places(own: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(own) - window)
        parts = lambda i: [F.get(own, i + n) for n in range(window)]
        text = lambda i: F.concat_ws(" ", *parts(i))
        hashes = F.transform(starts, lambda i: F.xxhash64(*parts(i)))
        by_text = _let(F.sort_array(F.transform(starts, lambda i: F.struct(text(i).alias("text"), i.alias("at")))),
                       lambda ordered: F.transform(alike(ordered, lambda a, b: a["text"] == b["text"]), lambda w: w["at"]))

        def by_hash(repeated: Column) -> Column:
            before = lambda i: F.get(repeated, i - 1)
            clash = F.exists(F.transform(repeated, lambda key, i: (prefix(key) == prefix(before(i))) & (text(place(key)) != text(place(before(i))))),
                             lambda differs: F.coalesce(differs, F.lit(False)))
            return F.when(clash | (F.size(own) >= 2**PLACE_BITS), by_text).otherwise(F.transform(repeated, place))

        def by_key(all_hashes: Column) -> Column:
            keys = F.transform(all_hashes, lambda h, i: F.shiftleft(h, PLACE_BITS).bitwiseOR(i.cast("long")))
            return _let(_let(F.sort_array(keys), lambda ordered: alike(ordered, lambda a, b: prefix(a) == prefix(b))), by_hash)

        # Most texts repeat no window, which a hash set shows sooner than sorting.
        return _let(hashes, lambda h: F.when(F.size(F.array_distinct(h)) < F.size(h), F.sort_array(by_key(h)))
                    .otherwise(F.array().cast("array<int>")))

    covered = lambda at: F.aggregate(
        at, F.struct(F.lit(-window).alias("last"), F.lit(0).alias("words")),
        lambda acc, i: F.struct(i.alias("last"), (acc["words"] + F.least(i - acc["last"], F.lit(window))).alias("words")),
        lambda acc: acc["words"])
    return _let(words, lambda own: F.when(F.size(own) > window, covered(places(own))).otherwise(0))


def text_measures(text: Column) -> dict[str, Column]:
    """Counts for a whole text: words, their characters, symbols, lines with words and repeats of each."""
    words = F.array_remove(F.split(text, f"{SPACE}+"), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    return {
        "words": _let(words, lambda own: F.struct(
            F.size(own).alias("n_words"), F.length(F.array_join(own, "")).alias("word_chars"), repeated_words(own).alias("n_repeat_words"))),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOLS)),
        "lines": _let(lines, lambda own: F.struct(F.size(own).alias("n_lines"), (F.size(own) - F.size(F.array_distinct(own))).alias("n_dup_lines"))),
    }


def broken_rules() -> dict[str, Column]:
    """The rules over the measures; true where a document breaks one."""
    words = F.col("n_words")
    return {
        "short": words < LEAST_WORDS,
        "repetitive": 100 * F.col("n_repeat_words") > MOST_REPEATED * words,
        "symbols": 10 * F.col("n_symbols") > words,
        "repeated_lines": 10 * F.col("n_dup_lines") > 3 * F.col("n_lines"),
        "word_length": ~F.col("word_chars").between(3 * words, 10 * words),
    }


def drawn_in_rates(hosts: DataFrame, rules: list[str]) -> DataFrame:
    """Failure rates of hosts, each drawn towards the rate of all documents.

    ``hosts`` has ``host``, ``n`` documents and the failures for each rule, which become rates. The
    prior is worth as many documents as the variation between hosts beyond pure chance suggests.
    """
    n = F.col("n").cast("double")
    sums = [F.count(F.lit(1)).alias("hosts"), F.sum(n).alias("n"), F.sum(n * n).alias("squares")]
    for rule in rules:
        sums += [F.sum(rule).alias(rule), F.sum(F.col(rule) * F.col(rule) / n).alias(f"{rule}_spread")]
    total = hosts.agg(*sums).first()
    rates = {}
    for rule in rules:
        rate = (total[rule] or 0) / (total["n"] or 1)
        chance, weight = rate * (1 - rate), total["n"]
        if chance:
            free = total["hosts"] - 1
            spread = (total[f"{rule}_spread"] - total["n"] * rate * rate) / chance - free
            alike = spread / max(total["n"] - total["squares"] / total["n"] - free, 1)
            weight = 1 / min(max(alike, 1 / (1 + total["n"])), 1) - 1
        rates[rule] = (F.col(rule) + weight * rate) / (n + weight) if total["n"] else F.lit(0.0)
    return hosts.withColumns(rates)


def judge_by_host(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", host_col: str = "source") -> DataFrame:
    """Each document's measures, ``base_failed``, ``host_failed`` and ``kept``.

    Columns: ``doc_id``, ``host`` and those. A null text has no words. A document without a host
    is judged by its text alone and counts for no host. Repeated rows are judged one by one.
    Other columns are not read.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    measured = docs.select(F.col(id_col).alias("doc_id"), F.col(host_col).alias("host"),
                           *[c.alias(n) for n, c in text_measures(text).items()])
    measured = cut_lineage(measured.select("doc_id", "host", F.col("n_symbols").cast("long").alias("n_symbols"),
                                           *[F.col(f"{s}.{c}").cast("long").alias(c) for s, c in (
                                               ("words", "n_words"), ("words", "word_chars"), ("words", "n_repeat_words"), ("lines", "n_lines"), ("lines", "n_dup_lines"))]))
    rules = broken_rules()
    hosts = (measured.where(F.col("host").isNotNull()).groupBy("host")
             .agg(F.count(F.lit(1)).alias("n"), *[F.count_if(broken).cast("double").alias(r) for r, broken in rules.items()]))
    rates = drawn_in_rates(cut_lineage(hosts), [*rules])
    failed = rates.where(F.greatest(*rules) > MOST_FAILING).select("host", F.lit(True).alias("host_failed"))
    base = rules["short"] | rules["repetitive"]
    return (measured.join(broadcast_if_small(failed, BROADCAST_HOSTS), "host", "left")
            .withColumn("host_failed", F.coalesce("host_failed", F.lit(False))).withColumn("base_failed", base)
            .withColumn("kept", ~F.col("base_failed") & ~F.col("host_failed"))
            .select("doc_id", "host", *MEASURES, "base_failed", "host_failed", "kept"))


def judged_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents judged by their texts and sources."""
    return judge_by_host(spark.read.parquet(f"{data_dir}/documents.parquet")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "host", "n_lines", "host_failed")
