"""Words that are misspelt forms of more frequent ones.

Near words differ by one inserted, deleted or replaced letter.  They are found by
walking tries level by level.  A trie is a table of edges: node, the letters of
the edge, and the node it leads to.  A walk is a row: word, position in it, node,
and edits made.  Each step joins the walks with the edges of their nodes; a walk
that reaches a word's end with one edit has found a near word.

Of two near words, either the first or the second half is the same in both.  So
there is one trie of words and one of reversed words.  Walks start at the middle
of a word and edit from there on, where tries branch little.  An edge holds all
letters up to the next node where words part or walks start, so the number of
levels depends on how often words part, not on their length.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bedcount.llm.tables import RunFolder

#: Letters of a word, and its occurrences, from which on it takes part.
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: How many times as frequent as the word its form must be.
RATIO = 10


def letter_runs(docs: DataFrame, least_letters: int = 1) -> DataFrame:
    """``doc_id`` and ``word`` for each run of Latin letters (A-Z, a-z and U+00C0 to U+00FF) in ``text``.

    Shorter runs than ``least_letters`` are left out.  Only A-Z are lower-cased.
    A null text has no runs.
    """
    lower = F.translate(F.col("text").cast("string"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return docs.select("doc_id", F.explode(
        F.regexp_extract_all(lower, F.lit(f"([a-zÀ-ÿ]{{{least_letters},}})"), F.lit(1))).alias("word"))


def word_counts(words: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """``word`` and ``n``, its rows in ``words``, of the words that are long and frequent enough."""
    return words.where(F.length("word") >= least_letters).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count)


def _letter_bit(letter: Column) -> Column:
    """A letter as one of 64 bits, an empty one included; some letters share a bit."""
    return F.call_function("shiftleft", F.lit(1).cast("long"), F.ascii(letter) % 64)


def _node(position: Column) -> Column:
    """The node that the first ``position`` letters of ``text`` lead to."""
    return F.xxhash64(F.substring("text", F.lit(1), position))


def tries(run: RunFolder, vocabulary: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The edges of both tries, and a walk at the middle of each word.

    Nodes are hashes of the letters that lead to them.  Two nodes with one hash
    share their edges, which can add wrong finds but loses none.
    """
    position, size = F.col("position"), F.length("text")
    # The mark in front keeps the two directions apart; it counts as a letter.
    texts = vocabulary.select("n", F.explode(F.array(
        F.concat(F.lit(">"), "word"), F.concat(F.lit("<"), F.reverse("word")))).alias("text"))
    middle = lambda letters: F.floor(letters / 2).cast("int") + 1
    # Walks of words that are one letter shorter start one letter earlier.
    places = texts.select("n", "text", F.explode(F.sequence(middle(size - 2), size)).alias("position"))
    following = F.substring("text", position + 1, F.lit(1))
    nodes = places.groupBy(_node(position).alias("node")).agg(
        F.min(following).alias("least"), F.max(following).alias("most"), F.bit_or(_letter_bit(following)).alias("onward"),
        F.max(position == middle(size - 1)).alias("start"))
    nodes = run.store(nodes.where("start or least <> most").select("node", "onward"), "nodes")
    stops = places.select("n", "text", "position", _node(position).alias("node")).join(nodes, "node").groupBy("text").agg(
        F.any_value("n").alias("n"), F.array_sort(F.collect_list(F.struct("position", "onward"))).alias("stops"))
    spans = stops.select("text", "n", F.posexplode("stops").alias("i", "stop"), F.get("stops", F.col("i") + 1).alias("next"))
    spans = spans.select("text", "n", "stop.position", F.col("next.position").alias("end"), "next.onward")
    last = F.col("end").isNull()
    edges = spans.select(
        "onward", _node(position).alias("node"),
        F.substring("text", position + 1, F.coalesce("end", size) - position).alias("letters"),
        F.when(~last, _node(F.col("end"))).alias("child"), F.when(last, F.col("text")).alias("near"),
        F.when(last, F.col("n")).alias("near_n")).distinct()
    walks = texts.select("text", middle(size - 1).alias("position"), _node(middle(size - 1)).alias("node"), F.lit(0).alias("edits"))
    return run.store(edges, "edges"), walks


def step(walks: DataFrame, edges: DataFrame) -> DataFrame:
    """Take every walk along every edge that it can follow with at most one edit in all.

    An edit is made where word and edge first differ.  At a word's end (``near``
    is given), nothing of the walking word may be left over.  Walks that made
    their edit end where no further edge has their next letter (``onward``).
    """
    size, left, ends = F.length("letters"), F.length("rest"), F.col("near").isNotNull()
    same = F.startswith("rest", "letters")
    to = lambda taken, edits: F.struct(taken.alias("taken"), edits.alias("edits"))
    ways = [F.when(same & (~ends | (left == size)), to(size, F.col("edits")))]
    for taken in (size - 1, size, size + 1):
        fits = F.when(ends, taken == left).otherwise(~same & (taken <= left))
        one_edit = F.levenshtein(F.substring("rest", F.lit(1), taken), "letters", 1) == 1
        ways.append(F.when((F.col("edits") == 0) & fits & one_edit, to(taken, F.lit(1))))
    met = walks.join(edges, "node").withColumn("rest", F.substring("text", F.col("position") + 1, F.length("text")))
    found = met.where((F.col("edits") == 0) | same).select(
        "text", "position", "child", "near", "near_n", "onward", F.inline(F.array(*ways)))
    following = F.substring("text", F.col("position") + F.col("taken") + 1, F.lit(1))
    leads_on = F.when(F.col("edits") == 1, ends | (F.col("onward").bitwiseAND(_letter_bit(following)) != 0)).otherwise(~ends)
    return found.where("edits is not null").where(leads_on).select(
        "text", (F.col("position") + F.col("taken")).alias("position"), F.col("child").alias("node"), "edits", "near", "near_n")


def near_words(run: RunFolder, vocabulary: DataFrame) -> DataFrame:
    """``word``, ``near`` and ``near_n`` for every two words that differ by one letter, in both directions.

    ``vocabulary`` has each ``word`` once, with its count ``n``.
    """
    edges, walks = tries(run, vocabulary)
    levels = []
    while not levels or not walks.isEmpty():
        levels.append(run.store(step(walks, edges), f"level_{len(levels)}"))
        walks = levels[-1].where("near is null").select("text", "position", "node", "edits")
    found = reduce(DataFrame.union, levels).where("near is not null")
    forward = lambda text: F.when(F.startswith(text, F.lit(">")), F.substring(text, 2, 1 << 30)).otherwise(
        F.reverse(F.substring(text, 2, 1 << 30)))
    found = found.select(forward(F.col("text")).alias("word"), forward(F.col("near")).alias("near"), "near_n").distinct()
    return found.where(F.levenshtein("word", "near", 1) == 1)


def roots(run: RunFolder, forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form that ``form`` leads to from word to word.

    Each round doubles how many forms a row has followed.  Forms grow more
    frequent, so they never lead back.
    """
    jumps, number = run.store(forms.select("word", F.col("form").alias("root"), F.lit(True).alias("open")), "forms"), 0
    while not jumps.where("open").isEmpty():
        number, onward = number + 1, jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        jumps = run.store(jumps.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("open")), f"roots_{number}")
    return jumps.select("word", "root")


def spelling_forms(spark: SparkSession, words: DataFrame, ratio: int = RATIO) -> DataFrame:
    """Group spelling variants under the word that they are a form of.

    ``words`` has a ``word`` per occurrence; null ones don't count, and other
    columns are ignored.  Returns for each word with ``LEAST_LETTERS`` letters
    and ``LEAST_COUNT`` occurrences: ``word``, ``n`` occurrences, ``n_near`` near
    words, and ``form``, the most frequent near word (ties: the first in
    code-point order) if it occurs at least ``ratio`` times as often, with its
    count ``form_n``.  ``root`` is the last form that forms lead to, or the word
    itself.  An empty table gives an empty result.
    """
    run = RunFolder(spark, "spelling_variants")
    vocabulary = run.store(word_counts(words), "vocabulary")
    near = near_words(run, vocabulary).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    is_form = -F.col("best.rank") >= ratio * F.col("n")
    table = run.store(vocabulary.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(is_form, F.col("best.near")).alias("form"),
        F.when(is_form, -F.col("best.rank")).alias("form_n")), "words")
    return table.join(roots(run, table.where("form is not null")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
