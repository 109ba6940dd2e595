"""Spelling variants of the words of a corpus, grouped under their usual form.

Two words are near when one inserted, deleted or replaced character turns one into the other.
The vocabulary is a trie held as a table: a row for each prefix tells which characters may
follow.  States (word, node, rest, edits) walk it level by level, all words at once: each level is a
join of the states at that depth with the trie nodes of that depth, and a state that
has spent its edit and its letters on a word's last node has found a neighbour.

An edit leaves either the first or the second half of a word untouched.  So each word enters the
trie at the node of its own first half, and a trie of reversed words at the node of its second half; the
crowded upper levels, where every letter can follow, are never searched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from conformer.llm.storage import stored

#: Maximal runs of Latin letters, U+00C0 to U+00FF included.
WORD = "[A-Za-z\\u00C0-\\u00FF]+"
#: Longer words, rare and mostly junk, meet by their exact halves, so a level of the trie is never walked for a few of them.
LONGEST_WALK = 40
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def words_in(docs: DataFrame, least_letters: int = 6) -> DataFrame:
    """(doc_id, word): a row for each occurrence of a word that is long enough, A-Z read as a-z."""
    runs = docs.select("doc_id", F.explode(F.regexp_extract_all("text", F.lit(WORD), F.lit(0))).alias("word"))
    runs = runs.where(F.char_length("word") >= least_letters)
    # Lower-casing whole strings is much quicker, but would change letters beyond A-Z too.
    plain = F.octet_length("word") == F.char_length("word")
    return runs.withColumn("word", F.when(plain, F.lower("word")).otherwise(F.translate("word", _UPPER, _LOWER)))


def word_counts(words: DataFrame, least_letters: int = 6, least_count: int = 5) -> DataFrame:
    """(word, n) for the words of ``words`` that are long and frequent enough."""
    counts = words.where(F.char_length("word") >= least_letters).groupBy("word").agg(F.count("*").alias("n"))
    return counts.where(F.col("n") >= least_count)


def _both_ways(words: DataFrame) -> DataFrame:
    """Each word forwards and backwards, with the length of the half that it enters the trie by."""
    half = F.floor(F.char_length("word") / 2).cast("int")
    ways = F.array(F.struct(F.lit(False).alias("back"), F.col("word").alias("letters"), half.alias("enter")),
                   F.struct(F.lit(True).alias("back"), F.reverse("word").alias("letters"), (F.char_length("word") - half).alias("enter")))
    return words.select(F.inline(ways))


def trie_nodes(ways: DataFrame) -> DataFrame:
    """(back, depth, node, ahead): for each prefix, the sets of next two characters; fewer where a word ends."""
    depths = F.sequence(F.floor((F.char_length("letters") - 1) / 2).cast("int"), F.char_length("letters"))
    prefixes = ways.select("back", "letters", F.explode(depths).alias("depth"))
    return prefixes.groupBy("back", "depth", F.expr("left(letters, depth)").alias("node")).agg(
        F.collect_set(F.expr("substring(letters, depth + 1, 2)")).alias("ahead"))


# States that a state at a trie node leads to.  With its edit spent, a word must go on as it is spelt; otherwise it also goes on with
# another letter in place of its next one, with a letter put before it, or, at the same node, without it.
_EXACT = "CASE WHEN array_contains(ahead, left(rest, 2)) AND rest <> '' THEN array(struct(concat(node, left(rest, 1)) AS node, substring(rest, 2) AS rest, edits)) ELSE array() END"
_REPLACED = "transform(filter(ahead, a -> a <> '' AND rest <> '' AND left(a, 1) <> left(rest, 1) AND substring(a, 2) = substring(rest, 2, 1)), a -> struct(concat(node, left(a, 1)) AS node, substring(rest, 2) AS rest, 1 AS edits))"
_INSERTED = "transform(filter(ahead, a -> a <> '' AND substring(a, 2) = left(rest, 1)), a -> struct(concat(node, left(a, 1)) AS node, rest, 1 AS edits))"


def _advance(states: DataFrame, nodes: DataFrame) -> DataFrame:
    """The states one level further down, and the finished ones (found: a neighbour's letters)."""
    # Leaving out the next letter moves the word, not the node, so it comes before the step.
    skipped = F.expr("CASE WHEN edits = 0 AND rest <> '' THEN array(struct(rest, edits), struct(substring(rest, 2) AS rest, 1 AS edits)) ELSE array(struct(rest, edits)) END")
    here = states.select("back", "letters", "node", F.inline(skipped)).join(nodes, ["back", "node"])
    onward = F.expr(f"CASE WHEN edits = 1 THEN {_EXACT} ELSE concat({_EXACT}, {_REPLACED}, {_INSERTED}) END")
    finished = F.expr("edits = 1 AND rest = '' AND array_contains(ahead, '')")
    ended = F.when(finished, F.array(F.struct(F.lit(None).cast("string").alias("node"), F.lit("").alias("rest"), F.lit(1).alias("edits"))))
    return here.select("back", "letters", F.col("node").alias("found"), F.inline(F.coalesce(ended, onward))).withColumn(
        "found", F.when(F.col("node").isNull(), F.col("found"))).distinct()


def _walk(words: DataFrame) -> DataFrame:
    """(word, near) by walking the trie."""
    ways = _both_ways(words)
    nodes = stored(trie_nodes(ways).repartition("back", "node").sortWithinPartitions("depth"), "trie-nodes")
    entering = stored(ways.select("back", "letters", "enter", F.expr("left(letters, enter)").alias("node"),
                                  F.expr("substring(letters, enter + 1)").alias("rest"), F.lit(0).alias("edits")), "entering-words")
    first, last = nodes.agg(F.min("depth"), F.max("depth")).first()
    columns = ["back", "letters", "node", "rest", "edits"]
    found, frontier = None, None
    for depth in range(first or 0, (last or -1) + 1):
        states = entering.where(F.col("enter") == depth).select(columns)
        states = states if frontier is None else states.unionByName(frontier)
        level = stored(_advance(states, nodes.where(F.col("depth") == depth).drop("depth")), "trie-level")
        frontier = level.where(F.col("node").isNotNull()).select(columns)
        ended = level.where(F.col("node").isNull()).select("back", "letters", "found")
        found = ended if found is None else found.unionAll(ended)
    if found is None:
        return words.select("word", F.col("word").alias("near")).limit(0)
    as_read = [F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(n) for c, n in (("letters", "word"), ("found", "near"))]
    return found.select(as_read)


def _long_pairs(words: DataFrame) -> DataFrame:
    """(word, near) for long words: one of the halves is equal, and a single edit is left."""
    ways = _both_ways(words).select("back", "letters", "enter")
    halves = ways.select("back", "letters", F.expr("left(letters, enter)").alias("half"))
    length = F.char_length("letters")
    other = ways.select("back", F.col("letters").alias("found"), F.explode(F.array_distinct(F.array(
        *[F.when(F.col("back"), F.ceil((length + k) / 2)).otherwise(F.floor((length + k) / 2)) for k in (-1, 0, 1)]))).alias("cut"))
    pairs = halves.join(other.select("back", "found", F.expr("left(found, int(cut))").alias("half")), ["back", "half"])
    pairs = pairs.where(F.levenshtein("letters", "found", 1) == 1)
    return pairs.select(*[F.when(F.col("back"), F.reverse(c)).otherwise(F.col(c)).alias(n) for c, n in (("letters", "word"), ("found", "near"))])


def near_words(words: DataFrame) -> DataFrame:
    """(word, near), both ways, for all distinct words that are one edit apart."""
    short, long = words.where(F.char_length("word") <= LONGEST_WALK + 1), words.where(F.char_length("word") > LONGEST_WALK)
    return _walk(short).unionAll(_long_pairs(long)).distinct()


def spelling_variants(words: DataFrame, times: int = 5) -> DataFrame:
    """Each word of ``words`` (word, n) with its usual form.

    Columns: word, n, n_near (words one edit apart), form (the most frequent of them, in a tie the first in
    code-point order, if it occurs at least ``times`` as often as the word, else NULL), form_n, and
    root, reached by following forms to the last (the word itself if it has none).  Each word
    must have one row; NULL words are left out.
    """
    words = stored(words.where(F.col("word").isNotNull()).select("word", F.col("n").cast("long").alias("n")), "words")
    pairs = near_words(words.select("word"))
    best = F.min(F.struct((-F.col("n")).alias("fewer"), "near"))
    usual = pairs.join(words.select(F.col("word").alias("near"), "n"), "near").groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    known = words.join(usual, "word", "left").withColumn("form_n", -F.col("best.fewer"))
    known = known.withColumn("form_n", F.when(F.col("form_n") >= times * F.col("n"), F.col("form_n")))
    known = stored(known.select("word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
                                F.when(F.col("form_n").isNotNull(), F.col("best.near")).alias("form"), "form_n"), "usual-forms")
    # Each step doubles the way that a word has come; counts grow along it, so it ends.
    roots = known.where(F.col("form").isNotNull()).select("word", F.col("form").alias("root"))
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = stored(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "variant-roots")
        roots = moved.select("word", "root")
        if moved.where("moved").isEmpty():
            break
    return known.join(roots, "word", "left").select("word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root"))
