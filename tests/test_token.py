"""The ring token hash against published vectors and the JVM's MurmurHash3 x64-128."""

import random

import pyarrow as pa

from ringtally.functions.murmur import murmur3_tokens, token_of_bytes

VECTORS = {
    "0": 3083240331115144064, "1": 8213365047359667313, "2": 5293579765126103566,
    "3": -155496620801056360, "42": -5291771196513038484, "123": -7468325962851647638,
    "999999": 5934602341978962927, "1000000": 857152554778707893,
    "123456789012345": -8615384237594390570, "1234567890123456": 5746133278497385720,
    "12345678901234567": 8396424490441422718,
}


def test_vectors():
    for key, tok in VECTORS.items():
        assert token_of_bytes(key.encode()) == tok


def test_against_jvm_for_every_length(spark):
    jvm_hash = spark._jvm.org.apache.commons.codec.digest.MurmurHash3
    rng = random.Random(7)
    for n in list(range(0, 80)) + [205, 1000]:
        raw = bytes(rng.randrange(256) for _ in range(n))
        assert token_of_bytes(raw) == jvm_hash.hash128x64(bytearray(raw))[0]


def test_arrow_batches_with_nulls_and_slices():
    arr = pa.array([b"0", None, b"42", b"", b"1234567890123456"], type=pa.binary())
    got = murmur3_tokens(arr).to_pylist()
    assert got == [VECTORS["0"], None, VECTORS["42"], token_of_bytes(b""), VECTORS["1234567890123456"]]
    assert murmur3_tokens(arr.slice(2, 2)).to_pylist() == [VECTORS["42"], token_of_bytes(b"")]
    assert murmur3_tokens(pa.array(["0", "42"])).to_pylist() == [VECTORS["0"], VECTORS["42"]]
