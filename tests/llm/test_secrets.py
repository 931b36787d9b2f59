"""Secret spans against plain patterns, and secrets under layers of encoding.  All credentials here are made up."""

import base64
import gzip
import random
import re
import zlib
from urllib.parse import quote

from visterm.llm import secrets
from visterm.llm.secrets import KINDS, find_secrets, hidden_matches

PATTERNS = {
    "assign": r"""((?ai:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def expected(text):
    out = []
    for kind, pattern in PATTERNS.items():
        for m in re.finditer(pattern, text or ""):
            if {"assign": lambda: len(m[2]) >= 6, "access": lambda: len(m[0]) >= 20, "hex": lambda: len(m[0]) >= 24}[kind]():
                out.append((kind, m.start(), m.end()))
    return out


def test_exact_formats(spark):
    rng = random.Random(8)
    pieces = ["é😀", " ", "token", "ToKen", "api_key", "APIKEY", "ſecret", "secret", "'", '"', " : ", "=", "abc", "hunter22", "AKIA", "ABCDEFGH01234567", "deadbeef", "0123456789abcdef", "%", "\\u", "\n"]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 40)))) for i in range(1000)]
    rows += [(2000, None), (2001, ""), (2002, "f" * 200_000), (2003, "token" + " " * 50_000), (None, "%" * 50_000), (2004, "\\u" * 50_000)]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = find_secrets(df).collect()
    assert len(got) == len(rows)
    texts = dict(rows)
    for r in got:
        assert [(KINDS[s["kind"]], s["start"], s["end"]) for s in r["base"]] == expected(texts[r["doc_id"]])
    assert find_secrets(df.limit(0)).count() == 0


def test_secrets_under_layers():
    secret = 'token = "s3cr3tvalue99"'
    layers = {
        "url": quote(secret),
        "unicode": "".join(f"\\u{ord(c):04x}" for c in secret),
        "base64": base64.b64encode(secret.encode()).decode(),
        "gzip": base64.b64encode(gzip.compress(secret.encode())).decode(),
        "zlib": base64.urlsafe_b64encode(zlib.compress(secret.encode())).decode(),
        "twice": base64.b64encode(quote(base64.b64encode(secret.encode()).decode() + " %").encode()).decode(),
    }
    for name, token in layers.items():
        text = f"before {token} after"
        assert (3, 7, 7 + len(token)) in hidden_matches(text) or any(7 <= s and e <= 7 + len(token) for _, s, e in hidden_matches(text)), name
    assert not hidden_matches("nothing to see in " + base64.b64encode(b"an ordinary sentence in here").decode())


def test_plain_secrets_do_not_hide_encoded_ones(spark):
    url = "see https://h.example/?token=abcdef1&q=%C3%A9t%C3%A9&next=%2Fcb%3Fpassword%3Dhunter22%26x and"
    json = '{"token":"abcdef1","note":"\\u0070assword\\u003dhunter22"}'
    twice = "token=abcdef1&next=" + quote(quote("/?password=hunter22"))
    df = spark.createDataFrame(enumerate([url, json, twice]), "doc_id long, text string")
    for r in find_secrets(df).collect():
        text = [url, json, twice][r["doc_id"]]
        assert [text[s["start"] : s["end"]] for s in r["base"]] in (["token=abcdef1"], ['token":"abcdef1'])
        want = ["password%3Dhunter22", "\\u0070assword\\u003dhunter22", "password%253Dhunter22"][r["doc_id"]]
        assert [text[s["start"] : s["end"]] for s in r["added"]] == [want]


def test_wrapped_and_unusual_base64():
    rng = random.Random(3)
    noise = " ".join(str(rng.random()) for _ in range(40))
    secret = "password=hunter22"
    layers = {
        "wrapped gzip": base64.encodebytes(gzip.compress(f"{noise} {secret}".encode())),
        "across a line end": base64.encodebytes(f"{'.' * 47} {secret} {noise}".encode()),
        "byte order mark": base64.b64encode(f"\ufeff{secret}".encode()),
        "terminal colours": base64.b64encode(f"\x1b[31m{secret}\x1b[0m".encode()),
        "utf-16": base64.b64encode(secret.encode("utf-16-le")),
        "wrapped utf-16": base64.encodebytes(f"{noise} {secret}".encode("utf-16")),
    }
    for name, token in layers.items():
        token = token.decode().strip()
        assert (3, 7, 7 + len(token)) in hidden_matches(f"before {token}\nafter"), name


def test_all_parts_of_compressed_data_are_searched(monkeypatch):
    """Made-up secrets in a second gzip part, before a wrong checksum, before damage, and far into a large layer."""
    first, second = b"password=hunter22 ", b" token=abcdef99"
    damaged = bytearray(gzip.compress(first + second))
    damaged[-6] ^= 255
    rng = random.Random(4)
    noise = bytes(rng.choice(b"ghijklmnop \n") for _ in range(300_000))
    cut = gzip.compress(first + noise)[:50_000]
    for data, n in ((gzip.compress(first) + gzip.compress(second), 2), (bytes(damaged), 2), (cut, 1), (zlib.compress(first + noise + second), 2)):
        for window in (1 << 24, 1 << 17):
            monkeypatch.setattr(secrets, "WINDOW_BYTES", window)
            text = f"see {base64.b64encode(data).decode()} end"
            assert {k for k, *_ in hidden_matches(text)} == {3}
            assert len({m.group() for r in secrets._readings(data) for m in secrets._ASSIGN.finditer(r)}) == n
