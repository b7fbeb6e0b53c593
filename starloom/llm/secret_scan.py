"""Find and redact credentials: known formats by pattern, and unknown ones by how badly they compress.

A *candidate* is a password in quotes or in a URL, the body of a private key, or a long token that is no plain name
shortly after a word such as ``key`` or ``bearer``. A Zstandard compressor is primed with common identifiers and the
text around the candidate, and compresses the candidate's neighbourhood with and without it. Identifiers and
placeholders add few bytes, because they are made of what the dictionary and their surroundings hold. A random key
adds most of its own length, and is reported.

Each text is scanned where it is read. Nothing is shuffled.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.llm.corpus import id_and_text, whole_text

# The known formats: a pattern, the group that holds the secret, and the characters that this needs at least.
PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": (r"AKIA[A-Z0-9]+", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
NOVEL = "novel"

# Words that announce a credential.
SENSITIVE = "passw(?:or)?d|passphrase|pwd|secret|token|key|auth|bearer|credential|signature|session|cookie"

# Words that identifiers, settings and placeholders are commonly made of.
IDENTIFIERS = tuple(
    """access account address admin algorithm application argument attribute authentication authorization
    backend base bucket buffer builder cache callback certificate change client column command configuration
    connection content context controller cookie create credentials current database default delete description
    development directory document dummy element enabled encoding encryption endpoint environment error example
    exception expiration factory field file filter format function generate handler header here identifier index
    insert instance interface internal length library local location manager message method middleware module
    name number object option parameter password path placeholder please policy primary private process
    production project property provider public refresh region replace repository request required resource
    response result sample secret security server service session settings signature source storage string
    system template test timeout token type update user validation value variable version with your""".split()
)

_WORTH_SCANNING = rf"(?i:{SENSITIVE})|://[^\s/@]+@|AKIA|[0-9a-f]{{24}}"
# A key's lines may be escaped, as in JSON. Its last lines may be short if the closing line follows.
_BREAK = r"(?:\s|\\[nr])++"
_BASE64 = "[A-Za-z0-9+/=]"
_KEY_BODY = rf"{_BASE64}{{40,}}+(?:{_BREAK}{_BASE64}{{40,}}+)*+(?:(?:{_BREAK}{_BASE64}++){{1,2}}(?={_BREAK}-----))?"
# A whole value such as ${NAME}, {{name}} or <name> only stands for a password.
_VARIABLE = r"""\$?[{(<]++[\w.-]++[})>]++["'@]"""
# Places that say where their secret ends. It is each pattern's only group.
_DELIMITED = (
    rf"PRIVATE KEY(?: BLOCK)?-----{_BREAK}(?:[\w-]++: [^\n\\]{{1,256}}+{_BREAK}){{0,8}}+({_KEY_BODY})",
    rf"""(?:passw(?:or)?d|passphrase|pwd)["']?\x20*+[:=]>?\x20*+["'](?!{_VARIABLE})([^\s"']++)(?=["'])""",
    rf"://[^\s:/@]{{0,64}}:(?!{_VARIABLE})([^\s/@]{{1,256}})(?=@)",
)
_ANNOUNCED = re.compile(
    "|".join([*_DELIMITED, f"(?:{SENSITIVE})[a-z_]{{0,16}}"]), re.ASCII | re.IGNORECASE
)
# Long parts joined by dots, as in a signed web token, are one token.
_TOKEN = re.compile(r"(?a)(?:[\w+/-]{16,}+={0,2}\.(?=[\w+/-]{16}))*+[\w+/-]+={0,2}")
# Words in snake, kebab, constant or camel case. Short words cost a compressor as much as random letters do.
_NAME = re.compile(
    r"(?:[_.-]*+(?:[A-Z]?[a-z]{1,15}+(?![a-z])|[A-Z]{1,15}+(?![A-Za-z])))++[_=]*"
)
_NEIGHBOURHOOD, _SURROUNDINGS = 256, 2048

_SPANS = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int32(),
            "end": pa.int32(),
            "secret_start": pa.int32(),
        }
    )
)
_SPANS_TYPE = "array<struct<kind: string, start: int, end: int, secret_start: int>>"

Span = tuple[str, int, int, int]


@dataclass(frozen=True)
class Novelty:
    """A token of ``min_length`` characters or more, starting within ``reach`` characters after a sensitive word
    on the same line, is a secret if it costs ``min_bits`` or more per character to compress.
    """

    min_length: int = 16
    reach: int = 24
    min_bits: float = 5.0
    identifiers: tuple[str, ...] = IDENTIFIERS


class _Scanner:
    def __init__(self, novelty: Novelty) -> None:
        self._novelty = novelty
        words = novelty.identifiers
        spellings = (
            "_".join(words),
            "_".join(words).upper(),
            "".join(word.capitalize() for word in words),
        )
        self._dictionary = f"_{'_'.join(spellings)}_".encode()

    def bits_per_character(self, text: str, start: int, end: int) -> float:
        """What the token adds to its compressed neighbourhood. Its own repetitions are not held in its favour."""
        token = text[start:end]
        before = text[max(start - _SURROUNDINGS, 0) : start].replace(token, "")
        after = text[end : end + _SURROUNDINGS].replace(token, "")
        primer = (
            self._dictionary
            + (before[:-_NEIGHBOURHOOD] + after[_NEIGHBOURHOOD:]).encode()
        )
        dictionary = zstandard.ZstdCompressionDict(
            primer, zstandard.DICT_TYPE_RAWCONTENT
        )
        compress = zstandard.ZstdCompressor(
            9, dictionary, write_content_size=False
        ).compress
        sizes = [
            len(
                compress(
                    f"{before[-_NEIGHBOURHOOD:]}{x}{after[:_NEIGHBOURHOOD]}".encode()
                )
            )
            for x in (token, "")
        ]
        return 8 * (sizes[0] - sizes[1]) / len(token)

    def _candidates(self, text: str) -> Iterator[tuple[int, int]]:
        looked_at = 0
        for word in _ANNOUNCED.finditer(text):
            if word.lastindex:
                start, looked_at = word.span(word.lastindex)
                if looked_at - start >= self._novelty.min_length:
                    yield start, looked_at
                continue
            line_end = text.find("\n", word.end(), word.end() + self._novelty.reach)
            limit = line_end if line_end >= 0 else word.end() + self._novelty.reach + 1
            while opening := _TOKEN.search(text, max(looked_at, word.end()), limit):
                start, looked_at = _TOKEN.match(text, opening.start()).span()
                is_long = looked_at - start >= self._novelty.min_length
                if (
                    is_long
                    and not text[start - 1].isalnum()
                    and not _NAME.fullmatch(text, start, looked_at)
                ):
                    yield start, looked_at

    def spans(self, text: str) -> list[Span]:
        found = [
            (kind, *match.span(), match.start(group))
            for kind, (pattern, group, least) in PATTERNS.items()
            for match in re.finditer(pattern, text)
            if match.end(group) - match.start(group) >= least
        ]
        known = np.zeros(len(text), bool)
        for _, _, end, secret_start in found:
            known[secret_start:end] = True
        for start, end in self._candidates(text):
            if (
                not known[start:end].all()
                and self.bits_per_character(text, start, end) >= self._novelty.min_bits
            ):
                found.append((NOVEL, start, end, start))
        return sorted(found, key=lambda span: span[1])

    def scan(self, texts: pa.Array) -> list[list[Span]]:
        """The spans of each text. One pass of an automaton tells the few texts that can have any."""
        worth_it = pc.match_substring_regex(texts, _WORTH_SCANNING).to_pylist()
        return [
            self.spans(text.as_py()) if wanted else []
            for text, wanted in zip(texts, worth_it)
        ]


def _blanked(text: str, spans: list[Span], marker: str) -> str:
    pieces, done = [], 0
    for start, end in sorted((secret_start, end) for _, _, end, secret_start in spans):
        if start > done or not pieces:
            pieces += text[done:start], marker
        done = max(done, end)
    return "".join(pieces) + text[done:]


def find_secrets(docs: DataFrame, novelty: Novelty = Novelty()) -> DataFrame:
    """For every row, its ``doc_id`` and its ``spans``: kind, start, end, and where in it the secret starts.

    Offsets count code points, and the end is excluded. The span of a known format is the whole match, for an
    assignment with its name; matches are the leftmost that do not overlap within their kind. Spans of kind
    ``novel`` are incompressible candidates that no known format covers. Spans are ordered by start, then by kind
    as in ``PATTERNS``. Null and empty texts have none. Rows are independent, whatever their ids.
    """

    @F.arrow_udf(_SPANS_TYPE)
    def spans_in(texts: pa.Array) -> pa.Array:
        return pa.array(_Scanner(novelty).scan(texts), _SPANS)

    return id_and_text(docs).select("doc_id", spans_in("text").alias("spans"))


def span_list(spans: Column) -> Column:
    """Spans as one text: ``kind:start:end``, joined by commas."""
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
        ),
        ",",
    )


def redact_secrets(
    docs: DataFrame, novelty: Novelty = Novelty(), marker: str = "[REDACTED]"
) -> DataFrame:
    """All rows and columns, with ``marker`` in place of each secret that ``find_secrets`` reports.

    The name in an assignment stays, and secrets that overlap share a marker. A null text stays null.
    """

    @F.arrow_udf("string")
    def redacted(texts: pa.Array) -> pa.Array:
        found = zip(texts, _Scanner(novelty).scan(texts))
        changed = [
            _blanked(text.as_py(), spans, marker) if spans else None
            for text, spans in found
        ]
        return pa.array(changed, pa.string())

    return docs.withColumn("text", F.coalesce(redacted(whole_text()), "text"))
