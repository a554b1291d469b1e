"""Licence scan: find licence notices in documents with a positional index of rare words."""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from driftwatch.session import fence

#: What separates words: ASCII characters other than digits and small letters (text is lower-cased first).
BREAKS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Template:
    """A notice: its label, its words, and the key phrase within them that must stand word for word."""

    label: str
    text: str
    key: str


#: Short phrases that are notices in themselves.
PHRASES = (
    Template("cc-by", "cc by", "cc by"),
    Template("gpl", "general public license", "general public license"),
    Template("reserved", "all rights reserved", "all rights reserved"),
)
#: Opening words of common public licence notices.
NOTICES = (
    Template("agpl", "gnu affero general public license", "affero general public license"),
    Template("apache", "licensed under the apache license version 2 0", "apache license"),
    Template("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
             "redistribution and use in source and binary forms"),
    Template("cc-by-nc", "licensed under cc by nc", "cc by nc"),
    Template("cc-by-sa", "licensed under cc by sa", "cc by sa"),
    Template("cc0", "cc0 1 0 universal public domain dedication", "public domain dedication"),
    Template("isc", "permission to use copy modify and or distribute this software for any purpose",
             "permission to use copy modify"),
    Template("lgpl", "gnu lesser general public license", "lesser general public license"),
    Template("mit", "released under the mit license", "mit license"),
    Template("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
             "permission is hereby granted free of charge"),
    Template("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    Template("unlicense", "this is free and unencumbered software released into the public domain",
             "free and unencumbered software"),
)


def words(text: Column) -> Column:
    """Words of a text in order: runs of a-z, 0-9 and non-ASCII characters, A-Z lower-cased."""
    return F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), UPPER, LOWER), BREAKS), lambda w: w != "")


def document_frequency(docs: DataFrame, text_col: str, vocabulary: list[str]) -> dict[str, int]:
    """Number of documents holding each word of ``vocabulary``, over all documents.

    At most one row per vocabulary word reaches the driver.
    """
    known = F.array(*map(F.lit, vocabulary))
    found = docs.select(F.explode(F.array_intersect(words(F.col(text_col)), known)).alias("word"))
    counts = {r["word"]: r["n"] for r in found.groupBy("word").agg(F.count("*").alias("n")).collect()}
    return {w: counts.get(w, 0) for w in vocabulary}


def _places(template: Template, frequency: dict[str, int], at, hits: Column) -> Column:
    """Start words of every place where the template's key phrase stands.

    The phrase's two rarest words are looked up; each position proposes a start (its own minus the
    word's position in the phrase), both must propose the same, and all words are then verified.
    """
    phrase = template.key.split()
    rare = sorted(range(len(phrase)), key=lambda i: (frequency[phrase[i]], i))[:2]

    def proposed(r: int) -> Column:
        return F.transform(F.filter(hits, lambda i: at(i) == phrase[r]), lambda i: i - r)

    both = reduce(F.array_intersect, map(proposed, rare))
    return F.filter(both, lambda s: reduce(lambda a, b: a & b, [F.coalesce(at(s + i) == w, F.lit(False))
                                                                for i, w in enumerate(phrase)]))


def _score(template: Template, at, start: Column) -> Column:
    """Share of the template's words that stand where it has them, its key phrase being at ``start``."""
    notice, phrase = template.text.split(), template.key.split()
    lead = next(i for i in range(len(notice)) if notice[i : i + len(phrase)] == phrase)
    fits = [F.coalesce((at(start + i - lead) == w).cast("int"), F.lit(0)) for i, w in enumerate(notice)]
    return reduce(lambda a, b: a + b, fits) / F.lit(len(notice))


def _found(template: Template, is_phrase: bool, at, places: Column) -> Column:
    return F.transform(places, lambda s: F.struct(
        F.lit(template.label).alias("label"), s.cast("long").alias("start"),
        _score(template, at, s).alias("score"), F.lit(is_phrase).alias("is_phrase")))


def scan_licenses(docs: DataFrame, text_col: str = "text", phrases=PHRASES, notices=NOTICES) -> DataFrame:
    """Licence notices of each document.

    One pass counts in how many documents each template word occurs. From each key phrase the two
    words with the highest inverse document frequency are looked up in every document; places
    where their positions fit together are verified word by word. Nothing is shuffled but those counts.

    Returns one row per input row: ``doc`` (the input row), ``n_words``, ``places`` (array of
    label, start, score and whether it is one of ``phrases``; all places of every template).
    A null or empty text has no words and no places; repeated rows are scanned each for itself.
    """
    templates = [*phrases, *notices]
    vocabulary = sorted({w for t in templates for w in t.key.split()})
    frequency = document_frequency(docs, text_col, vocabulary)
    rare = sorted({w for t in templates for w in sorted(t.key.split(), key=lambda w: frequency[w])[:2]})
    split = fence(docs.select(F.struct("*").alias("doc"), words(F.col(text_col)).alias("words")))
    n = F.size("words")
    looked_up = F.when(n > 0, F.filter(F.sequence(F.lit(0), n - 1), lambda i: F.get("words", i).isin(rare)))
    hits = fence(split.select("doc", "words", n.cast("long").alias("n_words"),
                              F.coalesce(looked_up, F.array().cast("array<int>")).alias("hits")))
    at = lambda i: F.get(F.col("words"), i)
    found = [_found(t, t in phrases, at, _places(t, frequency, at, F.col("hits"))) for t in templates]
    none = F.array().cast("array<struct<label:string,start:bigint,score:double,is_phrase:boolean>>")
    places = F.when(F.size("hits") > 0, F.concat(*found)).otherwise(none)
    return fence(hits.select("doc", "n_words", places.alias("places")))


def license_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per document of ``documents``: licence labels, and where the short phrases stand."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    base = F.filter("places", lambda p: p["is_phrase"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda p: p["label"]))), ",")
    starts = F.transform(base, lambda p: p["start"])
    return scan_licenses(docs).select(
        F.col("doc.doc_id").alias("doc_id"), "n_words", F.size(base).cast("long").alias("n_base"),
        F.array_min(starts).alias("first_word"), F.array_max(starts).alias("last_word"),
        labels(base).alias("base_labels"), labels(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda p: p["score"])), F.lit(0.0)).alias("score"))
