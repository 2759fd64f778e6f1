"""Licence notices against a plain search for consecutive words."""

import random
import re
import time

from pyspark.sql import functions as F

from ringtally.llm import jobs, license_scan

from .rows import SCHEMA, documents


def brute_force(text):
    text = re.sub("[A-Z]", lambda c: c[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
    found = [(i, label) for label, phrase in license_scan.PHRASES for i in range(len(words))
             if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in found]
    return len(words), len(found), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in found}))


def test_phrases_against_brute_force(spark, tmp_path):
    rng = random.Random(4)
    parts = ["MIT", "License", "license", "mit", "apache", "General", "PUBLIC", "public", "general", "é", "licensé", "a1", "2.0", "\x00", "Mıt"]
    made = [rng.choice(["", " ", ",\n"]) + "".join(rng.choice(parts) + rng.choice([" ", "-", " ", ". "]) for _ in range(rng.randint(0, 60)))
            for _ in range(300)]
    rows = documents() + [(1000 + i, t, None, None, None, "x", "y", "z") for i, t in enumerate(made)]
    spark.createDataFrame(rows, SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    got = jobs.document_licenses(spark, str(tmp_path)).collect()
    order = lambda r: (r[0] is None, r[0] or 0, r[1])
    assert sorted((tuple(r)[:6] for r in got), key=order) == sorted(((r[0], *brute_force(r[1])) for r in rows), key=order)
    assert all(r.score == 1 for r in got if r.n_base) and all((r.score > 0) == bool(r.labels) for r in got)


def test_notices(spark):
    """Notices count with a word or two changed, not without their key phrase; clashing columns are replaced."""
    texts = {
        "cc-by-nc": "All of it.\nLicensed under CC BY-NC 4.0.", "cc-by": "licensed under CC BY 4.0", "": "It is licensed under a licence by CC.",
        "bsd": "Redistribution and use, in source and binary forms, with or without changes, are permitted",
        "mit": "Permission is hereby granted, free of charge, to any person getting a copy of this software",
        "gpl,lgpl": "under the terms of the GNU Lesser General Public License", "apache": "Licensed under the Apache License, Version 2.0"}
    docs = spark.createDataFrame([(k, v, "x") for k, v in texts.items()], "want string, text string, licenses string")
    found = license_scan.find_licenses(docs)
    assert found.columns == ["want", "text", "licenses", "n_words"]
    for r in found.collect():
        assert ",".join(sorted({x.label for x in r.licenses})) == r.want


def test_no_texts(spark):
    assert license_scan.find_licenses(spark.createDataFrame([], "text string")).count() == 0


def test_time_grows_with_the_text(spark):
    def seconds(n):
        docs = spark.createDataFrame([("mit license general " * n,)], "text string").persist()
        docs.count()
        started = time.perf_counter()
        assert license_scan.find_licenses(docs).select(F.size("licenses")).first()[0] == n
        return time.perf_counter() - started
    seconds(1000)
    assert seconds(200_000) < 6 * seconds(100_000) + 3
