"""Find licence notices in texts by the positions of rare licence words, as DataFrame functions only.

Each notice is a template: a run of words with a key phrase in it. How rare its words are is
counted over all texts. A text is searched for the two rarest words of each template; where both
stand as far apart as in the template, the template is laid over the text, its key phrase has to
stand in place, and most of its other words too.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ringtally.llm.common import computed_once

#: Words are runs of digits, English letters and characters beyond ASCII, in lower case.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Phrases that name a licence wherever they stand.
PHRASES = (("mit", "mit license"), ("apache", "apache license"), ("gpl", "general public license"))
#: Notices with the phrase that each must hold.
NOTICES = (
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software", "permission is hereby granted"),
    ("apache", "licensed under the apache license version 2 0", "apache license version 2"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted", "source and binary forms"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    ("unlicense", "this is free and unencumbered software released into the public domain", "free and unencumbered software"),
    ("cc-by", "licensed under cc by 4 0", "under cc by 4"),
    ("cc-by-sa", "licensed under cc by sa 4 0", "under cc by sa"),
    ("cc-by-nc", "licensed under cc by nc 4 0", "under cc by nc"),
    ("cc-by-nd", "licensed under cc by nd 4 0", "under cc by nd"),
)
#: Share of a notice's words that have to stand in place.
LEAST_SHARE = 0.7


@dataclass(frozen=True)
class Template:
    """A run of words, the place of its key phrase in it, and whether it is a phrase of its own."""

    label: str
    words: tuple[str, ...]
    key_at: int
    key: tuple[str, ...]
    phrase: bool

    def rarest(self, frequency: dict[str, int]) -> list[tuple[str, int]]:
        """Its two rarest words with their places, key phrase first: only those words are sure to be there."""
        places = {w: i for i, w in reversed(list(enumerate(self.key, self.key_at)))}
        return sorted(places.items(), key=lambda p: (frequency.get(p[0], 0), p[1]))[:2]


def templates(phrases=PHRASES, notices=NOTICES) -> list[Template]:
    """The index's templates; a key phrase that its notice does not hold is an error."""
    found = [Template(label, tuple(p.split()), 0, tuple(p.split()), True) for label, p in phrases]
    for label, notice, key in notices:
        at = re.search(rf"\b{re.escape(key)}\b", notice)
        if at is None:
            raise ValueError(f"the notice of {label} does not hold its key phrase {key!r}")
        found.append(Template(label, tuple(notice.split()), len(notice[:at.start()].split()), tuple(key.split()), False))
    return found


def words_of(text: Column | str) -> Column:
    """The words of a text in order; null and texts without a word give none."""
    return F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_WORDS, -1), "")


def word_frequencies(docs: DataFrame, index: list[Template]) -> dict[str, int]:
    """In how many texts each word of a key phrase stands, counted over all texts."""
    vocabulary = F.array(*[F.lit(w) for w in sorted({w for t in index for w in t.key})])
    return {r.word: r.texts for r in docs.select(F.explode(F.array_intersect(vocabulary, words_of("text"))).alias("word"))
            .groupBy("word").agg(F.count("*").alias("texts")).collect()}


def _literals(words: tuple[str, ...]) -> Column:
    return F.array(*[F.lit(w) for w in words])


def _places(template: Template, rare: list[tuple[str, int]], words: Column, hits: Column) -> Column:
    """Where in ``words`` the template stands: its start and the share of its words in place."""
    starts = lambda word, at: F.transform(F.filter(hits, lambda h: h["word"] == word), lambda h: h["at"] - at)
    agreed = F.array_intersect(starts(*rare[0]), starts(*rare[-1]))
    key = lambda s: F.slice(words, s + template.key_at + 1, len(template.key)) == _literals(template.key)
    # A notice may begin before the text does: only the words inside the text are compared.
    inside = lambda s: F.transform(_literals(template.words), lambda w, i: F.when(s + i >= 0, F.get(words, s + i)) == w)
    share = lambda s: F.size(F.filter(inside(s), lambda same: F.coalesce(same, F.lit(False)))) / F.lit(float(len(template.words)))
    found = F.transform(F.filter(agreed, lambda s: (s + template.key_at >= 0) & key(s)), lambda s: F.struct(
        F.lit(template.label).alias("label"), F.lit(template.phrase).alias("phrase"), s.cast("long").alias("start"), share(s).alias("share")))
    return F.filter(found, lambda f: f["share"] >= LEAST_SHARE)


def find_licenses(docs: DataFrame, index: list[Template] | None = None) -> DataFrame:
    """``docs`` with n_words and ``licenses``: label, phrase, start (word, from 0) and share of each notice found.

    ``phrase`` tells the phrases that name a licence from whole notices. Every place of a phrase is found. Null and empty
    texts have no words and no licences; rows are kept as they are, repeated ones and other columns too,
    but for columns of the two new names, which are replaced. An empty table stays empty.
    """
    index = templates() if index is None else index
    frequency = word_frequencies(docs, index)
    rare = [t.rarest(frequency) for t in index]
    looked_up = sorted({w for r in rare for w, _ in r})
    none = F.array().cast("array<struct<label:string,phrase:boolean,start:bigint,share:double>>")

    def scan(words: Column) -> Column:
        hits = F.filter(F.transform(words, lambda w, i: F.struct(w.alias("word"), i.alias("at"))), lambda h: h["word"].isin(looked_up))
        found = lambda hs: F.flatten(F.array(*[_places(t, r, words, hs) for t, r in zip(index, rare)]))
        return F.struct(F.size(words).cast("long").alias("n_words"),
                        computed_once(hits, lambda hs: F.when(F.size(hs) < 2, none).otherwise(found(hs))).alias("licenses"))

    return docs.withColumn("licenses", computed_once(words_of("text"), scan)).withColumns(
        {"n_words": F.col("licenses.n_words"), "licenses": F.col("licenses.licenses")})
