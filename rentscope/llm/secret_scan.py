"""Secrets in texts: known patterns, and strings that a primed compressor finds novel."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentscope.llm.common import texts_of

KINDS = ("assign", "access", "hex", "novel")
_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
#: Parts of the names above, one of which any match must hold; searching them first is faster.
_NAMES = ("passw", "secret", "token", "api")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
#: Words that make what follows them sensitive, and a string that may be a secret.
_CONTEXT = re.compile(
    r"(?:auth|bearer|credential|private|passphrase|passcode|passwd|password|pwd|secret|token|signature|api.?key|access.?key)",
    re.ASCII | re.IGNORECASE,
)
_START = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{12}", re.ASCII)
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*[0-9])[A-Za-z0-9+/_=-]{12,}", re.ASCII)
#: The first line of a key block, and what may stand between two lines of one string: line ends (also escaped),
#: indents, quotes and signs that join or comment lines.
_KEY_BLOCK = re.compile(r"-----BEGIN ([A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?)-----")
_LINE_END = re.compile(r"""["']?[\x20\t]*[,+\\]?[\x20\t]*(?:\r?\n|(?:\\r)?\\n)[\x20\t]*(?:[>#*+]|//)?[\x20\t]*["']?""")
#: A further line of a string: nothing else may stand on it.
_LINE = re.compile(r"""[A-Za-z0-9+/_=-]+(?=["']?[\x20\t]*[,;+\\]?[\x20\t]*(?:\r?\n|\\r|\\n|$)|["'])""", re.ASCII)
#: Lines of a broken string are long, but for the last.
_FULL_LINE = 40
#: Lines between the first of a key block and the key, and words that no key holds.
_HEADERS = re.compile(r"(?:(?:\r?\n|\\n)[\x20\t]*[A-Za-z-]+:\x20[^\r\n\\]*)*(?:\r?\n[\x20\t]*(?=\r?\n))?")
_PROSE = re.compile(r"(?:[A-Za-z]+[,.]?\x20){4}")
#: What code and configuration commonly hold near a secret: it costs the compressor little.
_DICTIONARY = " ".join(
    """abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 9876543210 import from return class function
    const public private static void string number boolean null true false none self this async await request response
    header headers authorization bearer basic client server config configuration settings environment variable export
    username password passwd passphrase secret secret_key token access_token refresh_token api_key apikey private_key
    public_key credential credentials signature session cookie database connection host localhost port user admin root
    example placeholder changeme your_api_key_here your_password_here xxxxxxxxxxxxxxxx version release build timestamp
    http:// https:// www. .com .org .net .json .yaml .html index.html 127.0.0.1 0.0.0.0 192.168.0.1 2020-01-01 00:00:00
    get set put post delete update select insert where default value values name id key type data file path url""".split()
).encode()
#: Characters before a candidate in which a sensitive word makes it suspect.
NEAR = 48


def _size(text: bytes) -> int:
    # The compressor is cheap to make and has no state that a thread could share.
    dictionary = zstandard.ZstdCompressionDict(_DICTIONARY, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    return len(zstandard.ZstdCompressor(level=3, dict_data=dictionary, write_content_size=False).compress(text))


def novelty(text: str, start: int, end: int, around: int = 200) -> float:
    """Bytes that a part of a text adds to its compressed surroundings, for each of its own bytes."""
    rest = (text[max(0, start - around) : start] + text[end : end + around]).encode("utf-8", "replace")
    own = text[start:end].encode("utf-8", "replace")
    # Its own text twice: what the first copy costs beyond the second is new to the compressor.
    return max(0, _size(rest + b" " + own) - _size(rest)) / len(own)


def _key_blocks(text: str) -> Iterator[tuple[int, int]]:
    """Private keys from their first line to the end of their last, or of the text if that is missing."""
    at = 0
    while begin := _KEY_BLOCK.search(text, at):
        last = f"-----END {begin[1]}-----"
        following = _KEY_BLOCK.search(text, begin.end())
        end = text.find(last, begin.end(), following.start() if following else len(text))
        if end >= 0 and not _PROSE.search(text, begin.end(), end):
            at = end + len(last)
            yield begin.start(), at
        else:  # as far as its lines go
            first = _HEADERS.match(text, begin.end()).end()
            at = _last_line(text, first, _FULL_LINE)
            if at > first:
                yield begin.start(), at


def _last_line(text: str, end: int, size: int) -> int:
    """Where a string ends that goes on in the lines after ``end``, the line before having ``size`` characters."""
    while size >= _FULL_LINE and (gap := _LINE_END.match(text, end)) and (line := _LINE.match(text, gap.end())):
        # A short last line must look like one: prose and names of settings aren't part of the string.
        own = line[0]
        if len(own) < _FULL_LINE and not (own.endswith("=") or any(c.isdigit() for c in own)):
            break
        end, size = line.end(), len(own)
    return end


def find_spans(text: str, least_novelty: float = 0.7) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of each secret, in order; kinds are numbers of ``KINDS``.

    The pattern kinds are found wherever they stand.  A ``novel`` string has
    12 characters or more with a digit among them, follows a sensitive word
    closely, overlaps no pattern's match and adds ``least_novelty`` bytes or
    more for each of its own to the compressed text around it.  It goes on
    through directly following lines of the same string.  A private key's
    block is one ``novel`` string, up to its last line.
    """
    found: list[tuple[int, int, int]] = []
    lower = text.lower()
    reached = 0
    if any(name in lower for name in _NAMES):
        for m in _ASSIGN.finditer(text):
            if len(m[2]) >= 6:
                found.append((m.start(), 0, m.end()))
                # The pattern ends with its line; further lines of the string are a span of their own.
                if m.end() > reached and (reached := _last_line(text, m.end(), len(m[2]))) > m.end():
                    found.append((_LINE_END.match(text, m.end()).end(), 3, reached))
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    if "-----BEGIN " in text:
        found += [(s, 3, e) for s, e in _key_blocks(text)]
    found.sort()
    starts = [s for s, _, _ in found]
    # The furthest end of all spans up to each: a candidate overlaps one if that lies behind its start.
    furthest = [0, *accumulate((e for _, _, e in found), max)]
    seen = 0
    for word in _CONTEXT.finditer(text):
        at = max(word.end(), seen)
        # A candidate may start up to NEAR characters after the word, and ends where it ends.
        while start := _START.search(text, at, word.end() + NEAR + 12):
            at = start.end()
            if not (m := _CANDIDATE.match(text, start.start())):
                continue
            at = seen = m.end()
            if furthest[bisect_left(starts, m.end())] > m.start():
                continue
            if novelty(text, m.start(), m.end()) >= least_novelty:
                at = seen = _last_line(text, m.end(), len(m[0]))
                found.append((m.start(), 3, seen))
    return sorted(found)


def scan(docs: DataFrame, *more: Column) -> DataFrame:
    """``(doc_id, spans)`` and the columns ``more``, one row per document row.

    ``spans`` is an array of ``(start, kind, end, novelty)``, offsets in
    characters, the end exclusive; it is empty for null, empty and clean
    texts.  A span with a low novelty, such as a placeholder, is likely no secret.
    """
    frame = texts_of(docs, *more)
    rest = [f for f in frame.schema if f.name != "text"]
    kind = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64()), ("novelty", pa.float64())]))

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans = [
                [{"start": s, "kind": KINDS[k], "end": e, "novelty": novelty(t, s, e)} for s, k, e in find_spans(t)]
                for t in batch.column(1).to_pylist()
            ]
            yield pa.RecordBatch.from_arrays(
                [batch.column(f.name) for f in rest] + [pa.array(spans, kind)], [f.name for f in rest] + ["spans"]
            )

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in rest)
    return frame.mapInArrow(work, f"{schema}, spans array<struct<start:long,kind:string,end:long,novelty:double>>")


def count(spans: str, kind: str) -> Column:
    """The number of spans of one kind."""
    return F.size(F.filter(F.col(spans), lambda s: s["kind"] == kind)).cast("long")


def digest(spans: str, kinds: tuple[str, ...] = KINDS) -> Column:
    """Spans of some kinds as text: ``kind:start:end``, comma-joined in order."""
    chosen = F.filter(F.col(spans), lambda s: s["kind"].isin(*kinds))
    return F.array_join(F.transform(chosen, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def redact(docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with each secret in ``text`` replaced by ``mark``.

    Overlapping secrets are replaced as one.  ``n_chars``, where there is
    such a column, is counted anew for changed texts; null texts stay null.
    """

    def clean(text: str) -> str:
        out, at = [], 0
        for start, _, end in find_spans(text):
            if start >= at:
                out += [text[at:start], mark]
            at = max(at, end)
        return "".join(out) + text[at:]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = [t if t is None else clean(t) for t in batch.column(at).to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.schema.field(at).type))

    found = docs.mapInArrow(work, docs.schema)
    if "n_chars" in docs.columns:
        found = found.withColumn("n_chars", F.when(F.contains("text", F.lit(mark)), F.length("text").cast("long")).otherwise(F.col("n_chars")))
    return found
