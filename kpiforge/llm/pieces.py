"""Cut texts into the pieces that a byte-level BPE tokenizer encodes one by one.

Byte-level BPE never merges across the pieces of its split pattern (letters,
digits, other signs, white space, English contractions), so a text's tokens are
those of its pieces. The pattern is run as a finite-state machine of eight
states over character classes. Texts are processed in parallel: the characters
are dealt into chunks, each chunk is reduced to a map from the state before it to
the state after it, a prefix scan composes the maps, and with each chunk's first
state known all chunks report their cuts at once.
"""

from __future__ import annotations

import json
import os
from unicodedata import category

import numpy as np
from tokenizers import Tokenizer

from kpiforge.llm.text_hashing import mix, powers

# Character classes.
SPACE, LETTER, DIGIT, OTHER = range(4)
# Symbols: a letter, a digit, another sign, white space before more white space or the end, a last blank or other
# white space before a visible character, an apostrophe that may open a contraction of one or of two letters. The same
# again at the start of a text, then padding.
_L, _N, _O, _W, _BLANK, _GAP, _SHORT, _LONG = range(8)
_PADDING = 16
# States: a piece must start; inside letters, digits, signs, white space; after a blank that joins what follows; one or
# two letters of a contraction to come.
_NEW, _IN_L, _IN_N, _IN_O, _IN_W, _JOIN, _ONE, _TWO = range(8)
_CHUNK = 256
# After any symbol, states that lead to the same next state are one kind; one state stands for each kind.
_KINDS = np.array([_NEW, _IN_O, _ONE, _TWO], np.uint8)
_KIND = np.array([0, 0, 0, 1, 0, 1, 2, 3], np.uint8)


def _machine() -> tuple[np.ndarray, np.ndarray]:
    """Next state and whether a piece starts, by symbol and state."""
    step, cut = np.zeros((17, 8), np.uint8), np.zeros((17, 8), bool)
    inside = {_L: _IN_L, _N: _IN_N, _O: _IN_O, _SHORT: _IN_O, _LONG: _IN_O}
    for symbol in range(8):
        for state in range(8):
            if state in (_ONE, _TWO):
                step[symbol, state] = _ONE if state == _TWO else _NEW
                continue
            if symbol in inside:
                joins = state in (_JOIN, inside[symbol])
                cut[symbol, state], step[symbol, state] = not joins, inside[symbol]
                if not joins and symbol in (_SHORT, _LONG):
                    step[symbol, state] = _ONE if symbol == _SHORT else _TWO
            elif symbol == _W:
                cut[symbol, state], step[symbol, state] = state != _IN_W, _IN_W
            else:
                cut[symbol, state], step[symbol, state] = True, _JOIN if symbol == _BLANK else _NEW
        step[symbol + 8], cut[symbol + 8] = step[symbol, _NEW], cut[symbol, _NEW]
    step[_PADDING] = range(8)
    return step, cut


_STEP, _CUT = _machine()


def byte_characters() -> dict[str, int]:
    """The printable character that stands for each byte in byte-level vocabularies, and its byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


def default_tokenizer() -> str:
    """The file of a byte-level BPE tokenizer in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def character_classes(tokenizer: Tokenizer) -> np.ndarray:
    """Class of every code point, asked from the tokenizer itself so that Unicode versions agree.

    Characters that Python takes for one class are asked about together, and one by one only if they form several pieces.
    """
    pieces = tokenizer.pre_tokenizer.pre_tokenize_str
    signs = (("a", LETTER), ("1", DIGIT), ("!", OTHER))
    kinds = {"L": LETTER, "N": DIGIT}
    classes = np.full(0x110000, OTHER, np.uint8)
    for block in [*range(0, 0x40000, 0x1000), 0xE0000]:
        points = np.array([p for p in range(block, block + 0x1000) if not 0xD800 <= p < 0xE000], np.int64)
        likely = np.array([kinds.get(category(chr(p))[0], OTHER) for p in points])
        for sign, kind in signs:
            alike = points[likely == kind]
            if len(pieces(sign + "".join(map(chr, alike)))) == 1:
                classes[alike] = kind
                continue
            classes[alike] = SPACE
            for before, found in signs:
                text = "".join(f"{before}{chr(p)}\r" for p in alike)
                cut = np.zeros(len(text) + 1, bool)
                cut[[at[0] for _, at in pieces(text)]] = True
                classes[alike[~cut[1 : len(text) : 3]]] = found
    return classes


def special_texts(tokenizer: Tokenizer) -> list[bytes]:
    """Texts that the tokenizer always takes for one token."""
    return [t["content"].encode() for t in json.loads(tokenizer.to_str())["added_tokens"]]


def _cuts(symbols: np.ndarray) -> np.ndarray:
    """Whether a piece starts at each symbol."""
    n = len(symbols)
    chunks = np.full(-(-n // _CHUNK) * _CHUNK, _PADDING, np.uint8)
    chunks[:n] = symbols
    chunks = np.ascontiguousarray(chunks.reshape(-1, _CHUNK).T)
    table = _STEP.ravel()
    maps = np.broadcast_to(_KINDS[:, None], (4, chunks.shape[1]))
    for row in chunks:
        maps = table[row * np.uint8(8) + maps]
    distance = 1
    while distance < maps.shape[1]:  # prefix scan: maps[:, i] becomes the map of all chunks up to i
        later = np.take_along_axis(maps[:, distance:], _KIND[maps[:, :-distance]].astype(np.intp), axis=0)  # the earlier map first
        maps = np.concatenate([maps[:, :distance], later], axis=1)
        distance *= 2
    state = np.concatenate([[np.uint8(_NEW)], maps[0, :-1]])
    cuts = np.empty(chunks.shape, bool)
    for k, row in enumerate(chunks):
        at = row * np.uint8(8) + state
        cuts[k] = _CUT.ravel()[at]
        state = table[at]
    return cuts.T.ravel()[:n]


def split(data: np.ndarray, offsets: np.ndarray, classes: np.ndarray, specials: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Byte positions where pieces start, with the end of the data last, and each text's first piece.

    ``offsets`` are the byte positions where the texts start and the end of the last.
    """
    raw = data.tobytes()
    points = np.frombuffer(raw.decode("utf-8", "surrogatepass").encode("utf-32-le", "surrogatepass"), np.uint32)
    starts = np.flatnonzero((data & 0xC0) != 0x80)  # of the characters
    kind = classes[points]
    first = np.zeros(len(data) + 1, bool)
    first[offsets] = True
    hidden = np.zeros(len(data), bool)
    for special in specials:
        at = raw.find(special)
        while at >= 0:
            stop = at + len(special)
            if not first[at + 1 : stop].any():
                first[[at, stop]] = True
                hidden[at + 1 : stop] = True
            at = raw.find(special, stop)
    begins = first[starts]
    ends = np.append(begins[1:], True)
    following = np.append(kind[1:], SPACE)
    symbols = np.array([_W, _L, _N, _O], np.uint8)[kind]
    last = (kind == SPACE) & (following != SPACE) & ~ends
    symbols[last] = np.where(points[last] == 0x20, _BLANK, _GAP)
    marks = np.flatnonzero((points == 0x27) & ~ends)
    if len(marks):
        one = points[marks + 1]
        ended = ends[marks + 1]
        two = np.where(ended, 0, points[np.minimum(marks + 2, len(points) - 1)])
        symbols[marks[np.isin(one, [ord(c) for c in "stmd"])]] = _SHORT
        symbols[marks[np.isin(one.astype(np.uint64) * 0x110000 + two, [ord(a) * 0x110000 + ord(b) for a, b in ("re", "ve", "ll")])]] = _LONG
    cuts = starts[_cuts(symbols + np.uint8(8) * begins)] if len(points) else np.empty(0, np.int64)
    cuts = cuts[~hidden[cuts]]
    return np.append(cuts, len(data)), np.searchsorted(cuts, offsets)


def piece_hashes(data: np.ndarray, cuts: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each piece's bytes."""
    power, inverse = powers(len(data))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTES[data] * power[: len(data)], out=sums[1:])
    return mix((sums[cuts[1:]] - sums[cuts[:-1]]) * inverse[cuts[:-1]] + np.diff(cuts).astype(np.uint64))


_BYTES = mix(np.arange(1001, 1257, dtype=np.uint64))
