"""Find license notices by conditional compression.

A block of text that holds a notice compresses much better if the compressor already knows the
notice. So candidate blocks are compressed with each template as a raw zstandard dictionary, and
templates are ranked by the bytes they save. In that order they are aligned with their block word by
word, which confirms them or not and shows exactly where the wording differs. The first confirmed
one wins the words that it covers. One that fails leaves them to the next, so no notice is lost.

Candidates are the blocks around anchors: word pairs from one more part of a template than it may
have edits. However a notice is reworded within the tolerance, one of them stays whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from functools import cached_property
from itertools import chain, pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from concordat.llm.batches import map_texts
from concordat.llm.license_notices import SPDX_TAG, standard_notices

_NOTICES_SCHEMA = """array<struct<license: string, start: long, end: long, gain: double,
    differences: array<struct<expected: string, found: string>>, is_denied: boolean>>"""
# Scripts that are written without spaces. A word ends where they begin or end.
_UNSPACED_SCRIPT_RANGES = r"฀-႟ក-៿⺀-힯豈-﫿\U00020000-\U0003ffff"
_WORD_PATTERN = re.compile(
    rf"\d+(?:\.\d+)+|[^\W_{_UNSPACED_SCRIPT_RANGES}]+|(?:(?=\w)[{_UNSPACED_SCRIPT_RANGES}])+"
)
# Words that change what is granted, so that no difference may touch them.
_MEANING_CHANGING_WORDS = frozenset(
    "not no non never lesser affero later granted permitted".split()
)
# Words that may stand between a negation and the notice that it denies.
_LINKING_WORDS = frozenset(
    """be been available covered distributed licenced licensed offered provided published released
    subject by of to under a an the terms""".split()
)
_SPDX_ID_PATTERN = r"[A-Za-z0-9]+(?:[-.][A-Za-z0-9]+)*\+?"
_SPDX_EXPRESSION_PATTERN = re.compile(
    rf"{SPDX_TAG}[\s(]*({_SPDX_ID_PATTERN}(?:[ \t)]+(?:OR|AND|WITH)[ \t(]+{_SPDX_ID_PATTERN})*)",
    re.I,
)
_NOT_ALPHANUMERIC = bytes(byte for byte in range(256) if not bytes([byte]).isalnum())

# Lets matches start at the first word and end at the last.
_PADDING = b" " * 8


class _Notice(NamedTuple):
    license: str
    start: int
    end: int
    gain: float
    differences: list[tuple[str | None, str | None]]
    is_denied: bool


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] | None = None,
    tolerance: float = 0.1,
    into: str = "notices",
) -> DataFrame:
    """Add to every row the notices in its whole `text`, in order, replacing a column `into`.

    `templates` are pairs of license id and wording, by default the `standard_notices`. Case,
    punctuation and line breaks are ignored. Up to the share `tolerance` of a template's words may
    differ, but not a version number, a negation or the granting verb. The id in an SPDX tag must
    stand whole, and is also found after `OR` and `AND` in the tag's expression.

    A notice has its `license`, its characters `[start, end)`, the `gain` in compression and the
    `differences` as pairs of expected and found word. It `is_denied` after words like "not licensed
    under". Of overlapping notices the one whose template saves most bytes stands, then the longer
    one, then the first listed. Null and empty texts have none, long ones are read whole, repeated
    rows each get their result, and no rows give none.
    """
    scanner = _Scanner(
        standard_notices() if templates is None else templates, tolerance
    )
    result_type = to_arrow_type(DataType.fromDDL(_NOTICES_SCHEMA))

    def scan(texts: list[str]) -> pa.Array:
        found = [
            scanner.notices(text) if scanner.may_have_anchor(text) else []
            for text in texts
        ]
        return pa.array(found, result_type)

    return docs.withColumn(
        into, map_texts("text", scan, _NOTICES_SCHEMA, slice_bytes=1 << 20)
    )


def align_template(
    template: Sequence[str], block: Sequence[str]
) -> tuple[int, int, list[tuple]]:
    """The words `[start, stop)` of the block that are the fewest edits from the template.

    Also returns those edits as pairs of expected and found word, with None for a missing one.
    """
    words = np.array(block, object)
    steps = np.arange(len(block) + 1)
    costs = np.zeros((len(template) + 1, len(block) + 1), np.int32)
    for row, word in enumerate(template, 1):
        costs[row] = costs[row - 1] + 1
        costs[row, 1:] = np.minimum(
            costs[row, 1:], costs[row - 1, :-1] + (words != word)
        )
        costs[row] = np.minimum.accumulate(costs[row] - steps) + steps

    stop = int(costs[-1].argmin())
    row, column, edits = len(template), stop, []
    while row:
        expected = template[row - 1]
        found = block[column - 1] if column else None
        if column and costs[row, column] == costs[row - 1, column - 1] + (
            expected != found
        ):
            row, column = row - 1, column - 1
        elif costs[row, column] == costs[row - 1, column] + 1:
            row, found = row - 1, None
        else:
            column, expected = column - 1, None
        if expected != found:
            edits.append((expected, found))
    return column, stop, edits[::-1]


def _changes_meaning(expected: str | None, found: str | None) -> bool:
    return (
        bool(_MEANING_CHANGING_WORDS & {expected, found})
        or (expected or " ")[0].isdigit()
    )


def _normalize_alphanumeric(text: str) -> str:
    """A text's ASCII letters and digits alone, in lower case."""
    return text.lower().encode().translate(None, _NOT_ALPHANUMERIC).decode()


class _Template:
    """One wording. Its compressor is made on first use, which is inside a task."""

    def __init__(
        self, license_id: str, wording: str, tolerance: float, is_tag: bool = False
    ):
        self.license, self.is_tag = license_id, is_tag
        self.words = [word.lower() for word in _WORD_PATTERN.findall(wording)]
        self.text = " ".join(self.words).encode()
        self.max_edits = int(tolerance * len(self.words))
        self.word_chars = max(map(len, self.words), default=0) + 1

    def anchors(self) -> Iterator[tuple[int, tuple[str, ...]]]:
        """Place and words of the longest pair, or only word, in each of `max_edits + 1` parts."""
        parts = self.max_edits + 1
        for start, stop in pairwise(
            len(self.words) * part // parts for part in range(parts + 1)
        ):
            words = tuple(self.words[start:stop])
            pairs = enumerate(pairwise(words), start)
            yield max(
                pairs, key=lambda pair: len("".join(pair[1])), default=(start, words)
            )

    @cached_property
    def compressor(self) -> zstandard.ZstdCompressor:
        known = zstandard.ZstdCompressionDict(
            _PADDING + self.text + _PADDING, dict_type=zstandard.DICT_TYPE_RAWCONTENT
        )
        # These settings leave literals uncoded. Entropy coding would add noise of several bytes,
        # which is as much as a short notice saves.
        matches_only = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_FAST, target_length=1, min_match=5, hash_log=14
        )
        return zstandard.ZstdCompressor(
            dict_data=known, compression_params=matches_only
        )

    def size_of(self, block: bytes) -> int:
        return len(self.compressor.compress(_PADDING + block + _PADDING))

    def occurrences(self, block: list[str], first: int = 0) -> Iterator[tuple]:
        """Each confirmed `align`ment with a block whose words are numbered from `first`."""
        if sum(word not in block for word in self.words) > self.max_edits:
            return
        start, stop, edits = align_template(self.words, block)
        if len(edits) > self.max_edits:
            return
        if not any(_changes_meaning(*edit) for edit in edits):
            yield first + start, first + stop, edits
        yield from self.occurrences(block[:start], first)
        yield from self.occurrences(block[stop:], first + stop)


class _Scanner:
    def __init__(self, templates: Sequence[tuple[str, str]], tolerance: float):
        if not 0 <= tolerance < 1:
            raise ValueError("The tolerance must be at least 0 and below 1")
        self.unaided = _Template("", "", 0)
        self.by_anchor: dict[tuple[str, ...], list[tuple[_Template, int]]] = {}
        for license_id, wording in templates:
            if not _WORD_PATTERN.search(wording):
                raise ValueError(f"A wording of {license_id} has no words")
            is_tag = wording == f"{SPDX_TAG} {license_id}"
            continued = [
                f"{operator} {license_id}" for operator in ("OR", "AND") if is_tag
            ]
            for text in (wording, *continued):
                template = _Template(license_id, text, tolerance, is_tag)
                for place, anchor in template.anchors():
                    self.by_anchor.setdefault(anchor, []).append((template, place))

    @cached_property
    def automaton(self) -> ahocorasick.Automaton | None:
        """Finds the `_squeezed` anchors, unless nothing is left of one."""
        traces = {_normalize_alphanumeric("".join(anchor)) for anchor in self.by_anchor}
        if not traces or "" in traces:
            return None
        automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for trace in traces:
            automaton.add_word(trace)
        automaton.make_automaton()
        return automaton

    def may_have_anchor(self, text: str) -> bool:
        """A quick test that spares most texts from being cut into words."""
        return self.automaton is None or any(
            self.automaton.iter(_normalize_alphanumeric(text))
        )

    def notices(self, text: str) -> list[_Notice]:
        spans = np.fromiter(
            map(re.Match.span, _WORD_PATTERN.finditer(text)), np.dtype((np.int64, 2))
        )
        words = [word.lower() for word in _WORD_PATTERN.findall(text)]
        tagged = {
            tag.start(1) + name.end(): name[0].lower()
            for tag in _SPDX_EXPRESSION_PATTERN.finditer(text)
            for name in re.finditer(_SPDX_ID_PATTERN, tag[1])
        }
        standing, free = [], words.copy()
        for saved, template, block in self._ranking(words):
            for start, stop, edits in template.occurrences(free[block], block.start):
                span = int(spans[start, 0]), int(spans[stop - 1, 1])
                is_whole = (
                    not template.is_tag
                    or tagged.get(span[1]) == template.license.lower()
                )
                if is_whole and all(free[start:stop]):
                    free[start:stop] = [""] * (stop - start)
                    gain = saved / max(self._saving(template, template.words), 1)
                    is_denied = _is_negated(text, words, spans, start)
                    standing.append(
                        _Notice(template.license, *span, gain, edits, is_denied)
                    )
        return sorted(standing, key=lambda notice: notice.start)

    def _ranking(self, words: list[str]) -> list[tuple[int, _Template, slice]]:
        """The bytes that each template saves on each block that it could cover, most first."""
        starts = dict.fromkeys(
            (template, number - place)
            for number, pair in enumerate(pairwise(chain(words, [""])))
            for anchor in (pair, pair[:1])
            for template, place in self.by_anchor.get(anchor, ())
        )
        rated = []
        for template, start in starts:
            slack = template.max_edits
            block = slice(max(start - slack, 0), start + len(template.words) + slack)
            rated.append((self._saving(template, words[block]), template, block))
        return sorted(rated, key=lambda entry: (-entry[0], -len(entry[1].text)))

    def _saving(self, template: _Template, block: list[str]) -> int:
        """Words too long to be the template's are cut, or zstandard might store the block raw."""
        data = " ".join(word[: template.word_chars] for word in block).encode()
        return self.unaided.size_of(data) - template.size_of(data)


def _is_negated(text: str, words: list[str], spans: np.ndarray, start: int) -> bool:
    """Whether only `_LINKING` words and white space part the word `start` from a negation."""
    for place in reversed(range(start)):
        if text[spans[place, 1] : spans[place + 1, 0]].strip():
            break
        if words[place] not in _LINKING_WORDS:
            ending = text[max(spans[place, 0] - 2, 0) : spans[place, 1]].lower()
            is_no_longer = words[max(place - 1, 0) : place + 1] == ["no", "longer"]
            return (
                words[place] in ("not", "never")
                or ending in ("n't", "n’t")
                or is_no_longer
            )
    return False
