"""Quality rules for documents: repetition inside a text, and lines that a host repeats.

Everything here is built from Spark's own functions.  A line that stands in
many unlike documents of one host is a menu, notice or footer; documents that
consist mostly of such lines are rejected.  Copies of one document share all of
their lines without any of these being boilerplate, so documents are told apart
by what they hold besides the lines that many documents of the host share.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanewise.llm.scratch import stored

BLANK = r"\x09-\x0D\x20"
# Word pairs that stand for a line, and for the own text of a document.
LINE_PAIRS, OWN_PAIRS = 12, 8


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def positions(count: Column) -> Column:
    """0 to count - 1; no position if count isn't positive."""
    return F.when(count > 0, F.sequence(F.lit(0), count - 1)).otherwise(F.array().cast("array<int>"))


def run_hashes(words: Column, length: int) -> Column:
    """A fingerprint for every run of ``length`` consecutive words."""
    return let(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: F.transform(
        positions(F.size(hashes) - (length - 1)), lambda i: F.xxhash64(*(F.get(hashes, i + k) for k in range(length)))))


def words_in_repeats(runs: Column, length: int) -> Column:
    """How many words lie in runs that occur twice or more, from the fingerprints of all runs."""
    placed = F.sort_array(F.transform(runs, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def starts(s: Column) -> Column:
        same = lambda k, other: F.coalesce(F.get(s, k)["h"] == F.get(s, other)["h"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(positions(F.size(s)), lambda k: same(k, k - 1) | same(k, k + 1)), lambda k: F.get(s, k)["i"]))

    covered = lambda at: F.aggregate(positions(F.size(at)), F.lit(0).cast("long"), lambda total, k: total + F.least(
        F.lit(length), F.coalesce(F.get(at, k + 1) - F.get(at, k), F.lit(length))))
    return F.when(F.size(F.array_distinct(runs)) == F.size(runs), F.lit(0).cast("long")).otherwise(let(let(placed, starts), covered))


def measured(documents: DataFrame) -> DataFrame:
    """Counts and lines of every document; a NULL text counts as empty.

    Columns: doc_id, text_key (the text's fingerprint), host, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words and lines (fingerprint of the normalised line, its length,
    and some of its word pairs), of lines that hold a word.
    """
    text = F.coalesce("text", F.lit(""))
    split = documents.select(
        "doc_id", F.coalesce("source", F.lit("")).alias("host"), text.alias("text"),
        F.array_remove(F.split(text, f"[{BLANK}]+"), "").alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(f"[^{BLANK}]")).alias("lines"))
    return split.select(
        "doc_id", F.xxhash64("text").alias("text_key"), "host",
        F.size("words").cast("long").alias("n_words"),
        F.char_length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("text", F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        let(run_hashes(F.col("words"), 5), lambda runs: words_in_repeats(runs, 5)).alias("n_repeat_words"),
        F.transform("lines", lambda line: F.struct(
            line_key(line).alias("line"), F.char_length(line).alias("chars"), word_pairs(line).alias("pairs"))).alias("lines"))


def word_pairs(line: Column) -> Column:
    """The smallest fingerprints of a line's pairs of neighbouring words, which similar lines have in common."""
    words = F.array_remove(F.split(F.lower(line), f"[{BLANK}]+"), "")
    pairs = let(words, lambda w: F.when(F.size(w) > 1, run_hashes(w, 2)).otherwise(F.transform(w, lambda x: F.xxhash64(x))))
    return F.transform(F.slice(F.array_sort(F.array_distinct(pairs)), 1, LINE_PAIRS), lambda h: F.shiftright(h, 32).cast("int"))


def line_key(line: Column) -> Column:
    """A line's fingerprint without regard to case and spacing."""
    return F.xxhash64(F.trim(F.regexp_replace(F.lower(line), f"[{BLANK}]+", " ")))


def shared_lines(measures: DataFrame, most_documents: int) -> DataFrame:
    """For each document, its lines that over ``most_documents`` documents of its host hold, like or unlike.

    Columns: doc_id, host, shared (line, and n, its documents), and content,
    which tells unlike documents apart: a word pair of the document's own text.
    A changed word in a copy doesn't make own text, nor does a short remark
    under a long text.  A document without own text goes by the rarest of its
    shared lines, which its copies mostly have in common.
    """
    lines = measures.select("doc_id", "host", F.explode(F.array_distinct("lines.line")).alias("line"))
    often = lines.groupBy("host", "line").agg(F.count("*").alias("n")).where(F.col("n") > most_documents)
    held = lines.join(often, ["host", "line"]).groupBy("doc_id").agg(F.collect_set(F.struct("n", "line")).alias("shared"))
    of = lambda rows: F.aggregate(rows, F.lit(0).cast("long"), lambda n, line: n + line["chars"])
    is_shared = lambda line: F.array_contains("shared.line", line["line"])
    split = stored(measures.select("doc_id", "host", "lines").join(held, "doc_id").select(
        "doc_id", "host", "shared", of(F.col("lines")).alias("chars"),
        F.filter("lines", lambda line: ~is_shared(line)).alias("own"),
        F.array_distinct(F.flatten(F.filter("lines", is_shared)["pairs"])).alias("known")).select(
        "doc_id", "host", "shared", "known", (10 * of(F.col("own")) >= F.col("chars")).alias("much"),
        F.slice(F.array_sort(F.array_distinct(F.flatten("own.pairs"))), 1, OWN_PAIRS).alias("pairs")), "shared-lines")
    known = split.select("host", F.explode("known").alias("pair")).distinct()
    own = split.select("doc_id", "host", F.size("pairs").alias("size"), "much", F.explode("pairs").alias("pair")).join(
        known, ["host", "pair"], "left_anti").groupBy("doc_id").agg(
        F.min("pair").cast("long").alias("own"), F.count("*").alias("n"), F.any_value("size").alias("size"), F.any_value("much").alias("much")).where(
        (4 * F.col("n") > 3 * F.col("size")) & (F.col("much") | (F.col("size") >= 4)))
    return split.join(own.select("doc_id", "own"), "doc_id", "left").select(
        "doc_id", "host", "shared", F.coalesce("own", F.array_min("shared")["line"]).alias("content"))


def host_boilerplate(shared: DataFrame, most_documents: int) -> DataFrame:
    """The lines (host, line) that over ``most_documents`` unlike documents of a host hold, however many copies these have."""
    each = shared.select("host", "content", F.explode("shared.line").alias("line")).distinct()
    return each.groupBy("host", "line").agg(F.count("*").alias("unlike")).where(F.col("unlike") > most_documents).select("host", "line")


def judged(documents: DataFrame, most_documents: int = 20, least_left: float = 0.3) -> DataFrame:
    """Every document's measures and whether it is kept.

    ``base_failed``: under 10 words, or over 20 % of the words in repeated
    five-word runs.  Any other document is kept if at least ``least_left`` of
    its characters remain once the lines of ``host_boilerplate`` are gone.
    ``boilerplate`` lists the fingerprints of those lines.  ``documents`` needs
    doc_id (unique), text and source, its host; rows with NULLs are judged like
    empty values, and a NULL doc_id by the first rule alone.
    """
    measures = stored(measured(documents), "measures")
    lines = measures.select("doc_id", "host", F.explode("lines").alias("held")).select("doc_id", "host", "held.line", "held.chars")
    gone = lines.join(host_boilerplate(shared_lines(measures, most_documents), most_documents), ["host", "line"]).groupBy("doc_id").agg(
        F.sum("chars").alias("gone"), F.collect_set("line").alias("boilerplate"))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    total = F.aggregate("lines", F.lit(0).cast("long"), lambda n, line: n + line["chars"])
    left = total - F.coalesce("gone", F.lit(0)) >= least_left * total
    return measures.join(gone, "doc_id", "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & left).alias("kept"), "boilerplate", "text_key")


def without_rejected(documents: DataFrame, most_documents: int = 20, least_left: float = 0.3) -> DataFrame:
    """The documents that ``judged`` keeps, without the lines that their host repeats; all columns stay."""
    verdicts = judged(documents, most_documents, least_left).where("kept").groupBy(
        F.col("doc_id").alias("_id"), F.col("text_key").alias("_text")).agg(F.any_value("boilerplate").alias("_lines"))
    kept = documents.join(verdicts, documents["doc_id"].eqNullSafe(verdicts["_id"]) & (
        F.xxhash64(F.coalesce(documents["text"], F.lit(""))) == verdicts["_text"]))
    text = F.when(F.col("_lines").isNull(), F.col("text")).otherwise(F.array_join(
        F.filter(F.split("text", "\n"), lambda line: ~F.array_contains("_lines", line_key(line))), "\n"))
    return kept.withColumn("text", text).select(documents.columns)
