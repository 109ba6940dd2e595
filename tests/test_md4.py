"""MD4 keys: RFC 1320 test suite, padding boundaries, UTF-8, NULLs; recorded service digests."""

from __future__ import annotations

import struct

from conformer.functions.md4 import md4_hex, md4_hex_bytes

# Test suite of RFC 1320, appendix A.5.
RFC_VECTORS = {
    b"": "31d6cfe0d16ae931b73c59d7e0c089c0",
    b"a": "bde52cb31de33e46245e05fbdbd6fb24",
    b"abc": "a448017aaf21d8525fc10ae87aa6729d",
    b"message digest": "d9130a8164549fe818874806e1c7014b",
    b"abcdefghijklmnopqrstuvwxyz": "d79e1c308aa5bbcdeea8ed63df412da9",
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789": "043f8582f241db351ce627e153e7f0e4",
    b"1234567890" * 8: "e33b4ddc9c38f2199c3e7b164fcc0536",
}

# Keys of the sample claims that the lookup service returned for them.
SAMPLE_KEYS = {
    "CL_68545123": "238cf61c3a7e1574bf12615d87697e45",
    "CL_962234": "738f8bad9d69baf14f9264f8be6d821d",
    "CL_895168": "01ffa3820d8f2d9421ca828a53be7449",
    "CX_12066501": "3be76cd7f9646dd9d79132c46b3dd603",
    "RX_9845163": "96038ac921f5c5cc6405001d96760847",
    "CL_39904634": "572deffbf618d7c3b5f3448eb9c5c4c1",
    "U_7065313": "22e72db452e973fec96bd223cc67d213",
}


def slow_md4(message: bytes) -> str:
    """Plain one-message-at-a-time MD4, written independently as the brute-force check."""
    mask = 0xFFFFFFFF

    def rotl(x, s):
        return ((x << s) | (x >> (32 - s))) & mask

    data = message + b"\x80" + b"\x00" * ((55 - len(message)) % 64) + struct.pack("<Q", 8 * len(message))
    h = [0x67452301, 0xEFCDAB89, 0x98BADCFE, 0x10325476]
    for off in range(0, len(data), 64):
        x = struct.unpack("<16I", data[off:off + 64])
        a, b, c, d = h
        for i in range(16):
            k, s = i, [3, 7, 11, 19][i % 4]
            a, b, c, d = d, rotl((a + ((b & c) | (~b & d)) + x[k]) & mask, s), b, c
        for i in range(16):
            k, s = (i % 4) * 4 + i // 4, [3, 5, 9, 13][i % 4]
            a, b, c, d = d, rotl((a + ((b & c) | (b & d) | (c & d)) + x[k] + 0x5A827999) & mask, s), b, c
        order = [0, 8, 4, 12, 2, 10, 6, 14, 1, 9, 5, 13, 3, 11, 7, 15]
        for i in range(16):
            k, s = order[i], [3, 9, 11, 15][i % 4]
            a, b, c, d = d, rotl((a + (b ^ c ^ d) + x[k] + 0x6ED9EBA1) & mask, s), b, c
        h = [(v + w) & mask for v, w in zip(h, (a, b, c, d))]
    return struct.pack("<4I", *h).hex()


def test_rfc_vectors():
    assert md4_hex_bytes(list(RFC_VECTORS)) == list(RFC_VECTORS.values())


def test_brute_force_agrees_on_padding_boundaries_and_utf8():
    messages = [b"x" * n for n in (0, 1, 54, 55, 56, 57, 63, 64, 65, 119, 120, 200)]
    messages += ["ŠK_123".encode(), "CL_12ü".encode(), " CL_1 ".encode(), "é".encode() * 40]
    assert md4_hex_bytes(messages) == [slow_md4(m) for m in messages]
    assert all(slow_md4(m) == h for m, h in RFC_VECTORS.items())


def test_column_function_keeps_nulls_and_distinguishes_case_and_blanks(spark):
    df = spark.createDataFrame([(k,) for k in SAMPLE_KEYS] + [(None,), ("cl_68545123",), (" CL_68545123",)], "CLAIM_ID string")
    got = {r.CLAIM_ID: r.NSE_ID for r in df.select("CLAIM_ID", md4_hex("CLAIM_ID").alias("NSE_ID")).collect()}
    for claim_id, key in SAMPLE_KEYS.items():
        assert got[claim_id] == key
    assert got[None] is None
    assert len({got["cl_68545123"], got[" CL_68545123"], got["CL_68545123"]}) == 3
