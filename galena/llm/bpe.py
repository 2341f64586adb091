"""Byte-pair encoding by dynamic programming over prefixes.

A vocabulary splits a text into pieces (words with their leading blank, runs
of punctuation, ...) and encodes every piece on its own. The encoding of a
piece ends in exactly one token for every prefix of it: the token that is a
suffix of the prefix and is compatible with the last token of what precedes
it. One pass of an automaton over the piece yields all tokens ending at each
position; the unique compatible one is stored, and following the stored
tokens back from the end gives the exact ids.

Two neighbouring tokens are compatible when byte-pair encoding their joined
spelling would never merge across the border between them.
"""

from __future__ import annotations

import json
import re
import sys
import unicodedata
from array import array
from functools import cache, cached_property
from itertools import accumulate
from struct import pack

import ahocorasick

END_OF_WORD = "Ā"  # stands for the end-of-word suffix in spellings
MAX_CACHED_PIECES = 200_000
MAX_CACHED_LENGTH = 48
MAX_CACHED_PAIRS = 300_000
LATIN_SPACE = r"\t-\r \x85\xa0"
WHITE_SPACE = LATIN_SPACE + r"\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


@cache
def _category_ranges(major: str, highest: int) -> str:
    """A character-class body with the code points of a major category."""
    spans, start = [], None
    for code in range(highest + 2):
        inside = code <= highest and unicodedata.category(chr(code))[0] == major
        if inside and start is None:
            start = code
        elif not inside and start is not None:
            spans.append(f"\\U{start:08x}-\\U{code - 1:08x}")
            start = None
    return "".join(spans)


def _compile(pattern: str, highest: int = sys.maxunicode) -> re.Pattern:
    """Compile a tokenizer's split pattern for ``re``, which lacks \\p{...},
    to split texts without code points above ``highest``."""
    classes = {r"\p{L}": _category_ranges("L", highest), r"\p{N}": _category_ranges("N", highest),
               r"\s": WHITE_SPACE if highest > 255 else LATIN_SPACE}

    def expand(match: re.Match) -> str:
        body = match[0]
        for name, ranges in classes.items():
            body = body.replace(name, ranges)
        return body

    bracketed = re.compile(r"\[(?:\\p\{\w\}|\\.|[^\]\\])+\]")
    out, at = [], 0
    for match in bracketed.finditer(pattern):
        out += [_bare(pattern[at:match.start()], classes), expand(match)]
        at = match.end()
    return re.compile("".join(out) + _bare(pattern[at:], classes))


def _bare(part: str, classes: dict[str, str]) -> str:
    part = part.replace(r"\S", f"[^{WHITE_SPACE}]")
    for name, ranges in classes.items():
        part = part.replace(name, f"[{ranges}]")
    return part


# The split pattern that byte-level vocabularies use when they name none.
BYTE_LEVEL_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                      r"|\s+(?!\S)|\s+")


def _byte_alphabet() -> dict[str, str]:
    """Printable stand-ins of byte-level vocabularies, back to their bytes."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): chr(b) for b in plain} | {chr(256 + i): chr(b) for i, b in enumerate(other)}


class Vocabulary:
    """A byte-level BPE vocabulary read from the text of its JSON file.

    Supported are vocabularies without byte fallback whose merges come after
    the merges that made their parts, as training produces them; others raise
    ValueError. Special strings inside a text become their special token.
    """

    def __init__(self, source: str):
        spec = json.loads(source)
        model = spec["model"]
        suffix = model.get("end_of_word_suffix") or ""
        if model["type"] != "BPE" or model.get("byte_fallback") or model.get("ignore_merges"):
            raise ValueError("only plain byte-pair vocabularies are supported")
        self.ends_words = bool(suffix)
        self._read_splitting(spec)
        letters = _byte_alphabet()

        def spelling(token: str) -> str:
            ended = bool(suffix) and token.endswith(suffix)
            body = token[:-len(suffix)] if ended else token
            return "".join(map(letters.__getitem__, body)) + END_OF_WORD * ended

        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self._special_pattern = re.compile("(" + "|".join(
            re.escape(t) for t in sorted(self.special, key=len, reverse=True)) + ")") if self.special else None
        ids = {spelling(t): i for t, i in model["vocab"].items() if t not in self.special}
        size = max([*ids.values(), *self.special.values()]) + 1
        self.rank, self.left, self.right = [-1] * size, [0] * size, [0] * size
        self.merged: dict[tuple[int, int], int] = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = pair.split(" ") if isinstance(pair, str) else pair
            a, b = spelling(a), spelling(b)
            left, right, whole = ids[a], ids[b], ids[a + b]
            if max(self.rank[left], self.rank[right]) >= rank:
                raise ValueError("a merge precedes the merges of its parts")
            self.merged[left, right] = rank
            if self.rank[whole] < 0:
                self.rank[whole], self.left[whole], self.right[whole] = rank, left, right
        self.bytes = [b""] * size
        for text, i in ids.items():
            self.bytes[i] = text.rstrip(END_OF_WORD).encode("latin-1") + b" " * (END_OF_WORD in text)
        for text, i in self.special.items():
            self.bytes[i] = text.encode()
        self.start = size
        self.lengths = [0] * size
        self._spellings = ids
        self._known: dict[int, bool] = {}
        self._encoded: dict[str, bytes] = {}

    @cached_property
    def automaton(self) -> ahocorasick.Automaton:
        """Finds all tokens in a spelling; built by the first text to encode,
        so that a process that only decodes never holds it."""
        automaton = ahocorasick.Automaton()
        for text, i in self._spellings.items():
            base = self.rank[i] < 0
            if base and len(text.rstrip(END_OF_WORD)) > 1:
                continue  # never produced by a merge
            if base or self.compatible(self.left[i], self.right[i], self.rank[i]):
                automaton.add_word(text, (i, len(text)))
                self.lengths[i] = len(text)
        automaton.make_automaton()
        return automaton

    def _read_splitting(self, spec: dict) -> None:
        steps = spec.get("pre_tokenizer") or {}
        steps = steps.get("pretokenizers", [steps])
        kinds = [s.get("type") for s in steps]
        if kinds == ["ByteLevel"] and steps[0]["use_regex"] and not steps[0]["add_prefix_space"]:
            pattern = BYTE_LEVEL_PATTERN
        elif kinds == ["Split", "ByteLevel"] and not steps[1]["use_regex"] and steps[0]["invert"]:
            pattern = steps[0]["pattern"]["Regex"]
        else:
            raise ValueError(f"unsupported splitting: {kinds}")
        self._pieces = _compile(pattern).findall
        self._latin_pieces = _compile(pattern, 255).findall  # small classes match much faster
        norm = spec.get("normalizer") or {"normalizers": []}
        kinds = [s["type"] for s in norm.get("normalizers", [norm])]
        if kinds not in ([], ["NFC", "Replace", "Lowercase"]):
            raise ValueError(f"unsupported normalization: {kinds}")
        self._normalizes = bool(kinds)

    def compatible(self, a: int, b: int, before: int = sys.maxsize) -> bool:
        """Whether token ``b`` can follow token ``a``: no merge older than
        ``before`` joins the last part of ``a`` to the first part of ``b``
        while both parts exist. Of equal merges the leftmost comes first."""
        until_a, until_b = before, before - 1
        while True:
            rank = self.merged.get((a, b))
            if rank is not None and rank < until_a and rank <= until_b:
                return False
            if self.rank[a] > self.rank[b]:
                until_a, a = self.rank[a], self.right[a]
            elif self.rank[b] >= 0:
                until_b, b = self.rank[b], self.left[b]
            else:
                return True

    def last_tokens(self, piece: str) -> list[int | None]:
        """The last token of every non-empty prefix of a piece's spelling,
        None where no encoding ends. One further entry holds the number that
        stands for the start of the piece, so that index -1 finds it."""
        text = piece.encode("utf-8", "replace").decode("latin-1") + END_OF_WORD * self.ends_words
        last: list[int | None] = [None] * len(text)
        last.append(self.start)
        known = self._known
        for end, (token, size) in self.automaton.iter(text):
            if last[end] is None:
                before = last[end - size]
                if before is not None:
                    fits = known.get(before << 32 | token)
                    if fits is None:
                        fits = self._remember(before, token)
                    if fits:
                        last[end] = token
        return last

    def _remember(self, a: int, b: int) -> bool:
        if len(self._known) >= MAX_CACHED_PAIRS:
            self._known.clear()
        fits = self._known[a << 32 | b] = a == self.start or self.compatible(a, b)
        return fits

    def encode_piece(self, piece: str) -> bytes:
        """The ids of one piece as little-endian 32-bit integers."""
        last, lengths = self.last_tokens(piece), self.lengths
        at, ids = len(last) - 2, []
        while at >= 0:
            token = last[at]
            ids.append(token)
            at -= lengths[token]
        return pack(f"<{len(ids)}I", *reversed(ids))

    def split(self, text: str) -> list[str]:
        """The pieces of a text, special strings included."""
        if self._special_pattern is None or "<" not in text and all("<" in s for s in self.special):
            return self._plain_pieces(self.normalize(text))
        pieces: list[str] = []
        for i, part in enumerate(self._special_pattern.split(text)):
            pieces += [part] if i % 2 else self._plain_pieces(self.normalize(part))
        return pieces

    def _plain_pieces(self, text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return self._pieces(text)
        return self._latin_pieces(text)

    def normalize(self, text: str) -> str:
        """Composed and lower-cased character by character, where the
        vocabulary asks for it (so capital sigma has one lower case)."""
        if not self._normalizes:
            return text
        if text.isascii():
            return text.lower()
        return unicodedata.normalize("NFC", text).replace("Σ", "σ").lower()

    def encode_pieces(self, pieces: list[str]) -> list[bytes]:
        """The ids of each piece; frequent short pieces are remembered."""
        known = self._encoded
        out = list(map(known.get, pieces))
        at = -1
        for _ in range(out.count(None)):
            at = out.index(None, at + 1)
            out[at] = known.get(pieces[at]) or self._encode_new(pieces[at])
        return out

    def _encode_new(self, piece: str) -> bytes:
        if piece in self.special:
            return self.special[piece].to_bytes(4, "little")
        ids = self.encode_piece(piece)
        if len(piece) <= MAX_CACHED_LENGTH:
            if len(self._encoded) >= MAX_CACHED_PIECES:
                self._encoded.clear()
            self._encoded[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of a whole text as little-endian 32-bit integers."""
        return b"".join(self.encode_pieces(self.split(text)))

    def decode(self, ids: bytes) -> str:
        """The text that ids spell; invalid UTF-8 becomes U+FFFD."""
        numbers = array("I", ids)
        if sys.byteorder == "big":
            numbers.byteswap()
        return b"".join(map(self.bytes.__getitem__, numbers)).decode("utf-8", "replace")

    def running_counts(self, text: str) -> tuple[list[str], list[int]]:
        """The pieces of a text and its token count after each of them: what the
        text encodes to if it is cut there."""
        pieces = self.split(text)
        return pieces, [n // 4 for n in accumulate(map(len, self.encode_pieces(pieces)))]


@cache
def vocabulary(source: str) -> Vocabulary:
    """The vocabulary of a JSON text, built once per Python process."""
    return Vocabulary(source)


def read_vocabulary(path: str) -> str:
    """The JSON text of a vocabulary file (a few MB), to hand to tasks."""
    with open(path, encoding="utf-8") as file:
        source = file.read()
    Vocabulary(source)
    return source
