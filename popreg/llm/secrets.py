"""Secret scan: credentials in text, by their form and by how little a compressor can predict them.

Three kinds of secret have a fixed form: an assignment of a long value to a
name such as ``password`` (``assign``), an access key id (``access``) and a
long hexadecimal run (``hex``).  Further strings are candidates if they are
long, mix letters with digits and stand shortly after a word such as ``key``
or ``auth``, on the same line or an earlier one; directly after another such
string, as in a value wrapped over lines; or in a PEM block with such a label.  A candidate is measured by its marginal compressed size: the
bytes that zstandard needs for it when primed with a dictionary of the text
around it and of common identifiers.  Names, paths and numbers that recur in
the text compress well; a random key does not.  Candidates that need at least
``LEAST_NOVELTY`` of the bytes of a random string of the same length and
alphabet are reported as ``novel``.  The same measure
is given for the spans of fixed form, which are always reported.

Positions count code points; ends are exclusive.  Defined results for odd
input: a null text is empty and has no spans; repeated rows are each scanned;
texts are scanned whole; an empty table gives an empty result; further columns
are kept.
"""

from __future__ import annotations

import random
import re
import string
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pandas as pd
import zstandard
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

#: Kinds of span in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
#: Words and idioms of source code and configuration, known to the compressor beforehand.
IDENTIFIERS = """
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 import from return function class public private
static const String string integer boolean default undefined null None true false application/json text/html utf-8
Content-Type Authorization: Bearer Basic https://www. http://localhost:8080/ .example.com/index.html?id= &page=
user_id username user_name password_hash access_token refresh_token secret_key private_key public_key api_key
client_id client_secret session_id request_id created_at updated_at config.settings os.environ getenv() process.env.
version 1.0.0 release 2020-01-01T00:00:00Z -----BEGIN CERTIFICATE----- -----END PRIVATE KEY----- /usr/local/bin/
"""
LEAST_NOVELTY = 0.9
#: Alphabets of random strings, the smallest first; the last one stands for all others.
ALPHABETS = (string.digits, string.digits + "abcdef", string.digits + "ABCDEF", string.ascii_uppercase + "234567",
             string.digits + string.ascii_lowercase, string.digits + string.ascii_uppercase,
             string.digits + string.ascii_letters + "+/")
_SAMPLES = 16
_SURROUNDING = 256
_REACH = 48

_ASSIGN = re.compile(r"(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)",
                     re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_SENSITIVE = re.compile(r"passw|passphrase|pwd|secret|token|credential|bearer|auth|signature|private|key",
                        re.IGNORECASE | re.ASCII)
_PEM = re.compile(r"-----BEGIN ([A-Z0-9 ]+)-----(?:(?!-----).)*-----END", re.DOTALL)
#: What stands between the parts of a value that is wrapped over lines.
_WRAP = re.compile(r"[\s\"'+\\,]*\n[\s\"'+\\,]*")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_.=~-]{16,}")
_MIXED = re.compile(r"(?=.*[A-Za-z])(?=.*[0-9].*[0-9])")
_SPANS = T.ArrayType(T.StructType([
    T.StructField("kind", T.StringType()), T.StructField("start", T.IntegerType()),
    T.StructField("end", T.IntegerType()), T.StructField("novelty", T.DoubleType())]))


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    novelty: float


def _added_bytes(value: str, around: str) -> int:
    """Marginal compressed bytes of ``value`` for a compressor that knows the identifiers and ``around``."""
    primed = zstandard.ZstdCompressionDict((IDENTIFIERS + around).encode("utf-8", "replace"),
                                           dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=3, dict_data=primed, write_content_size=False, write_dict_id=False)
    return len(compressor.compress(value.encode("utf-8", "replace"))) - len(compressor.compress(b""))


@lru_cache(1 << 14)
def _random_bytes(length: int, alphabet: str) -> int:
    """The fewest bytes that some random strings need: from a certain length on, fewer than they have characters."""
    r = random.Random(length)
    return min(_added_bytes("".join(r.choices(alphabet, k=length)), "") for _ in range(_SAMPLES))


def novelty(text: str, start: int, end: int) -> float:
    """Marginal compressed bytes of ``text[start:end]``, as a share of what a random string of its kind needs.

    The compressor knows the identifiers and the text on both sides.
    """
    value = text[start:end]
    around = text[max(0, start - _SURROUNDING):start] + "\n" + text[end:end + _SURROUNDING]
    used = set(value) - set("=._~-")
    alphabet = next((x for x in ALPHABETS if used <= set(x)), ALPHABETS[-1])
    return min(1.0, _added_bytes(value, around) / max(1, _random_bytes(len(value), alphabet)))


def _of_fixed_form(text: str) -> list[tuple[int, int, int]]:
    found = [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def scan(text: str | None) -> list[Span]:
    """All spans of one text, by start and then in the order of ``KINDS``."""
    text = text or ""
    spans = [Span(KINDS[kind], start, end, novelty(text, start, end)) for start, kind, end in _of_fixed_form(text)]
    # A short run of digits inside a long value does not stand for the value.
    fixed = [(s.start, s.end, s.end - s.start if s.kind == "hex" else 0) for s in spans]
    blocks = [m.span() for m in _PEM.finditer(text) if _SENSITIVE.search(m[1])]
    block, last = 0, -1  # the PEM block at or after the candidate, and the end of the last one in sensitive context
    ahead, near = 0, []  # how many spans of fixed form start before the candidate's end, and those not yet passed
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        while block < len(blocks) and blocks[block][1] <= start:
            block += 1
        if not (_SENSITIVE.search(text, max(0, start - _REACH), start) or last >= 0 and _WRAP.fullmatch(text, last, start)
                or block < len(blocks) and blocks[block][0] < start):
            continue
        last = end
        near = [(b, run) for b, run in near if start < b]
        while ahead < len(fixed) and fixed[ahead][0] < end:
            near += [fixed[ahead][1:]] * (start < fixed[ahead][1])
            ahead += 1
        if not _MIXED.match(m[0]) or any(not run or 2 * run >= end - start for _, run in near):
            continue
        if (value := novelty(text, start, end)) >= LEAST_NOVELTY:
            spans.append(Span("novel", start, end, value))
    return sorted(spans, key=lambda s: (s.start, KINDS.index(s.kind)))


def secrets(text: Column) -> Column:
    """The spans of a text column: an array of (kind, start, end, novelty)."""
    def of(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for part in parts:
            yield pd.Series([[s._asdict() for s in scan(t)] for t in part], dtype=object)
    return F.pandas_udf(of, _SPANS)(text)
