"""Finding secrets in text, with a random forest that removes false alarms."""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.runtime import reliable_checkpoint

#: Labelled findings the forest is grown from, at most.
SAMPLE_ROWS = 20_000
#: Pairs of common letters; text is full of them, random strings are not.
_COMMON_PAIRS = "th|he|in|er|an|re|on|at|en|nd|ti|es|or|te|of|ed|is|it|al|ar|st|to|nt|ng|se|ha|as|ou|io|le"
_KEY_WORDS = "(?i)(token|secret|passw|pwd|credential|auth|api.?key|access.?key|private)"
_HASH_WORDS = "(?i)(commit|sha\\d*|md5|digest|checksum|revision|etag|uuid|blob)"


def candidates(documents: DataFrame) -> DataFrame:
    """``(doc_id, line, word, before, raw, value)`` of all strings of 16 or more
    letters, digits and ``+/_=-`` with a digit in them.

    ``line`` and ``word`` count from 0, words being parted by spaces; ``raw`` is the
    whole word and ``before`` the three words in front of it."""
    long = "[A-Za-z0-9+/_=-]{16,}"
    lines = (documents.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text"))
             .filter(F.col("text").rlike(long)).withColumn("words", F.split("text", " ")))
    words = lines.select("doc_id", "line", "words", F.posexplode("words").alias("word", "raw"))
    start = F.greatest(F.col("word") - 2, F.lit(1))
    return (words.withColumn("value", F.explode(F.regexp_extract_all("raw", F.lit(f"({long})"))))
            .filter(F.col("value").rlike("[0-9]"))
            .select("doc_id", "line", "word",
                    F.array_join(F.slice("words", start, F.col("word") - start + 1), " ").alias("before"),
                    "raw", "value"))


def _figures() -> dict[str, Column]:
    """What the forest looks at, for columns ``before``, ``raw`` and ``value``."""
    value, size = F.col("value"), F.length("value")
    count = lambda pattern: F.regexp_count(value, F.lit(pattern)) / size
    flag = lambda condition: condition.cast("double")
    return {
        "length": size.cast("double"),
        "digits": count("[0-9]"),
        "capitals": count("[A-Z]"),
        "changes": count("(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])"),
        "hexadecimal": flag(value.rlike("^[0-9a-f]+$|^[0-9A-F]+$")),
        "dictionary": count(f"(?i){_COMMON_PAIRS}"),
        "path": flag(F.col("raw").rlike("/[^ ]*/|\\.[a-z]{2,4}$|://")),
        "quoted": flag(F.col("raw").rlike("[\"']")),
        "assigned": flag(F.concat_ws(" ", "before", "raw").rlike("[=:] *[\"']?[A-Za-z0-9+/_=-]{16}")),
        "key_word": flag(F.concat_ws(" ", "before", "raw").rlike(_KEY_WORDS)),
        "hash_word": flag(F.concat_ws(" ", "before", "raw").rlike(_HASH_WORDS)),
    }


def secrets(documents: DataFrame, findings: DataFrame, min_probability: float = 0.5) -> DataFrame:
    """``candidates`` of ``documents (doc_id, text)`` that are secrets, with their
    ``probability``.

    A random forest learns from ``findings (before, raw, value, label)``, candidates that
    people have marked as secret (1) or false alarm (0), up to ``SAMPLE_ROWS`` of them.
    It judges length, changes between kinds of characters, common letter pairs,
    whether the word is a path, and the words in front.

    Null and empty texts have no candidates; repeated rows give repeated
    findings.  Without findings of both kinds every candidate is returned, with
    a null probability, as nothing is known to be a false alarm.
    """
    figures = _figures()
    assembler = VectorAssembler(inputCols=list(figures), outputCol="features")
    known = (findings.filter("label in (0, 1) and value is not null").orderBy(F.xxhash64("value", "before"))
             .limit(SAMPLE_ROWS).select(F.col("label").cast("double").alias("label"), F.coalesce("before", F.lit("")).alias("before"),
                                        F.coalesce("raw", "value").alias("raw"), "value"))
    sample = reliable_checkpoint(assembler.transform(known.withColumns(figures)).select("label", "features"))
    found = candidates(documents)
    if sample.select("label").distinct().count() < 2:
        return found.withColumn("probability", F.lit(None).cast("double"))
    forest = RandomForestClassifier(numTrees=30, maxDepth=8, seed=7).fit(sample)
    return (forest.transform(assembler.transform(found.withColumns(figures)))
            .withColumn("probability", vector_to_array("probability")[1])
            .filter(F.col("probability") >= min_probability).select(*found.columns, "probability"))
