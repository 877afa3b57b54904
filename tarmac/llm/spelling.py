"""Spelling variants: words one edit apart, found on a trie kept in tables and walked level by level.

Two words one edit apart agree before the edit and after it. So each word walks two tries, of the words and of the words
read backwards, and edits only happen in the later half of either walk, deep in the trie where few branches are left.

A step of the walk is a join: states (word, position, node, edited) meet the edges of their node. A node is named by the letters that
lead to it. An edge also tells what lies beyond it (word lengths and next letters), and states that can't arrive end there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.scratch import ScratchTables

#: Words with up to this many code points walk the tries. Longer ones, which are rare, meet by their halves.
LONGEST = 60

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, word) for each run of Latin letters (A-Z, a-z and U+00C0 to U+00FF) in the text of `docs`.

    Only A-Z are lower-cased. Null texts and texts without letters have no words. Rows of `docs` count one by one.
    """
    runs = docs.select("doc_id", F.explode(F.split("text", "[^A-Za-zÀ-ÿ]+")).alias("run")).where("run <> ''")
    run = F.col("run")
    return runs.select("doc_id", F.when(F.lower(run) == run, run).otherwise(F.translate(run, _UPPER, _LOWER)).alias("word"))


def group_spellings(words: DataFrame, least_length: int = 5, least_count: int = 3, ratio: int = 2) -> DataFrame:
    """Trace each word to the more frequent word it is likely a misspelling of.

    `words` has a column word with a row for each occurrence; other columns are ignored. Words take part with `least_length` code points
    and `least_count` occurrences, nulls don't. Two are near if one edit (a code point inserted, deleted or replaced) makes one the other.

    Returns word, form (the near word with most occurrences, ties by code point, if it has `ratio` times the word's; else null), root
    (the end of the chain of forms, the word itself if it has none), n (occurrences), n_near (near words) and form_n (the form's n).
    """
    counts = (
        words.groupBy("word").agg(F.count("*").alias("n"))
        .where((F.col("n") >= least_count) & (F.char_length("word") >= least_length)).checkpoint()
    )
    near = near_words(counts.select("word"))
    best = F.min(F.struct((-F.col("n")).alias("minus"), F.col("near").alias("word")))
    found = (
        near.join(counts.withColumnRenamed("word", "near"), "near")
        .groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    )
    has_form = -F.col("best.minus") >= ratio * F.col("n")
    described = counts.join(found, "word", "left").select(
        "word", F.when(has_form, F.col("best.word")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(has_form, -F.col("best.minus")).alias("form_n")).checkpoint()
    roots = _chain_ends(described.where("form is not null").select("word", F.col("form").alias("root")))
    return described.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _chain_ends(links: DataFrame) -> DataFrame:
    """Follow (word, root) links to their end. Each round doubles the steps taken; chains are short, as counts grow along them."""
    scratch = ScratchTables(links.sparkSession, "roots")
    links = scratch.keep(links.withColumn("moved", F.lit(True)))
    while not links.where("moved").isEmpty():
        further = links.select(F.col("word").alias("root"), F.col("root").alias("end"))
        links = scratch.keep(links.join(further, "root", "left").select(
            "word", F.coalesce("end", "root").alias("root"), F.col("end").isNotNull().alias("moved")))
    links = links.drop("moved").checkpoint()
    scratch.remove()
    return links


def near_words(words: DataFrame) -> DataFrame:
    """(word, near) for all pairs, in both orders, of distinct words that one edit tells apart. `words` has distinct words of two letters or more."""
    scratch = ScratchTables(words.sparkSession, "trie")
    length = F.char_length("word")
    walks = words.where(length <= LONGEST + 1).select(F.explode(F.array(
        F.struct(F.lit(False).alias("backward"), "word", F.floor(length / 2).cast("int").alias("start")),
        F.struct(F.lit(True).alias("backward"), F.reverse("word").alias("word"), F.ceil(length / 2).cast("int").alias("start")))).alias("walk")).select("walk.*")
    walks = scratch.keep(walks.withColumn("length", length))
    edges = scratch.keep(_edges(walks), "depth")
    walks = walks.where(F.col("length") <= LONGEST)
    depths = walks.agg(F.min("start"), F.max("length")).first()
    found, states = [], None
    for depth in range(depths[0], depths[1] + 1) if depths[0] is not None else ():
        entering = walks.where(F.col("start") == depth).select(
            "backward", "word", F.lit(depth).alias("position"), F.substring("word", 1, depth).alias("node"), F.lit(False).alias("edited"), "length")
        states = entering if states is None else states.where("not arrived").drop("arrived").union(entering)
        states = scratch.keep(_step(states, edges.where(F.col("depth") == depth).drop("depth")))
        found.append(states.where("arrived").select("backward", "word", F.col("node").alias("near")))
    plain = lambda side: F.when(F.col("backward"), F.reverse(side)).otherwise(F.col(side)).alias(side)
    pairs = [pairs.select(plain("word"), plain("near")) for pairs in found] + [_near_long_words(words.where(length > LONGEST))]
    pairs = reduce(DataFrame.union, pairs)
    both = pairs.union(pairs.select("near", "word")).distinct().checkpoint()
    scratch.remove()
    return both


def _bit(place: Column) -> Column:
    return F.call_function("shiftleft", F.lit(1).cast("long"), place)


def _letter_bit(letter: Column) -> Column:
    """One of 64 bits for a letter; an empty string sets none. Letters that share a bit only let more states live."""
    return F.when(letter == "", F.lit(0).cast("long")).otherwise(_bit(F.ascii(letter) % 64))


def _edges(walks: DataFrame) -> DataFrame:
    """Edges below the depths where edits begin: backward, depth, node, letter, child, words (that pass), lengths, next and ends.

    `lengths` has a bit for each length of the words beyond the edge, `next` one for each letter that can follow, and `ends` tells
    whether a word ends there.
    """
    # The shortest word that can bring an edit to a node begins half its length before.
    passing = walks.select("backward", "word", "length", F.explode(F.sequence(F.greatest(F.lit(1), F.col("start") - 1), "length")).alias("end"))
    following = F.substring("word", F.col("end") + 1, F.lit(1))
    return (
        passing.groupBy("backward", F.substring("word", F.lit(1), F.col("end")).alias("child"), (F.col("end") - 1).alias("depth"))
        .agg(F.count("*").alias("words"), F.bit_or(_bit(F.col("length"))).alias("lengths"),
             F.bit_or(_letter_bit(following)).alias("next"), F.max(F.col("end") == F.col("length")).alias("ends"))
        .withColumns({"node": F.substring("child", F.lit(1), F.col("depth")), "letter": F.substring("child", F.col("depth") + 1, F.lit(1))})
    )


def _step(states: DataFrame, edges: DataFrame) -> DataFrame:
    """States one node deeper. An edited state arrives if its word and a word of the trie end together."""
    own = F.substring("word", F.col("position") + 1, F.lit(1))
    same = own == F.col("letter")
    # Of the two words of a replaced letter the one with the lesser letter walks, and of an inserted letter the shorter word.
    # A letter inserted into a run of its kind is inserted at the run's end.
    outcomes = F.array(
        F.when(same & (F.col("edited") | (F.col("words") > 1)), F.struct((F.col("position") + 1).alias("position"), "edited", "length")),
        F.when(~F.col("edited") & (own < F.col("letter")) & (own != ""), F.struct((F.col("position") + 1).alias("position"), F.lit(True).alias("edited"), "length")),
        F.when(~F.col("edited") & ~same, F.struct("position", F.lit(True).alias("edited"), (F.col("length") + 1).alias("length"))))
    following = F.substring("word", F.col("position") + 1, F.lit(1))
    arrived = F.col("edited") & (following == "")
    alive = F.when(arrived, F.col("ends")).when(
        F.col("edited"), (F.col("next").bitwiseAND(_letter_bit(following)) != 0)
        & (F.col("lengths").bitwiseAND(_bit(F.col("length"))) != 0)).otherwise(True)
    return (
        states.join(edges, ["backward", "node"])
        .select("backward", "word", "child", "next", "lengths", "ends", F.explode(outcomes).alias("to")).where("to is not null")
        .select("backward", "word", "to.*", "child", "next", "lengths", "ends").where(alive)
        .select("backward", "word", "position", F.col("child").alias("node"), "edited", "length", arrived.alias("arrived"))
    )


def _near_long_words(words: DataFrame) -> DataFrame:
    """Pairs among long words: an edit leaves one half of the shorter word as it is, at the same end of the other word."""
    length = F.char_length("word")
    half = lambda of: F.array(
        F.struct(F.lit(0).alias("side"), of.alias("of"), F.sha2(F.substring("word", F.lit(1), F.floor(of / 2).cast("int")), 256).alias("half")),
        F.struct(F.lit(1).alias("side"), of.alias("of"), F.sha2(F.substring(F.reverse("word"), F.lit(1), F.floor(of / 2).cast("int")), 256).alias("half")))
    shorter = words.select("word", F.explode(half(length)).alias("key"))
    longer = words.select(F.col("word").alias("near"), F.explode(F.concat(half(length), half(length - 1))).alias("key"))
    return shorter.join(longer, "key").where((F.col("word") != F.col("near")) & (F.levenshtein("word", "near", 1) == 1)).select("word", "near")
