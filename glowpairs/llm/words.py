"""Cutting texts into pieces that a BPE tokenizer encodes independently of each other."""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

#: A space before white space, at the end, or beside a special token needs the slow split.
SPACE = r"[\s\v\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
SLICE_BYTES = 4 << 20
#: Marks that many tokenizers cut off the word before them, and words that may end in one.
MARKS = ".,;:!?"
PLAIN_WORD = f"^ ?[A-Za-z]+[{MARKS}]?$"
PLAIN_TEXT = f"[A-Za-z {MARKS}]*"


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer with its own truncation and padding switched off."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceSplitter:
    """Splits texts at spaces where the tokenizer never joins across.

    Byte-level tokenizers keep a space with the word after it; those that drop white space
    can be cut at any space. Texts of other tokenizers stay whole.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            rules = json.load(f)
        pre = json.dumps(rules["pre_tokenizer"])
        known = '"use_regex": true' in pre and '"add_prefix_space": false' in pre and not rules["normalizer"]
        self.keeps_space = known
        self.cuts = known or '"behavior": "Removed"' in pre
        specials = sorted((t["content"] for t in rules["added_tokens"]), key=len, reverse=True)
        self.special = "|".join(map(re.escape, specials)) or r"(?!)"
        self.slow = "|".join([f" {SPACE}| $", *map(re.escape, specials)]) if known else None
        steps = rules["normalizer"] or {"normalizers": []}
        steps = steps.get("normalizers", [steps])
        harmless = all(s["type"] in ("NFC", "Lowercase") or s.get("pattern") == {"Regex": r"\s+"} for s in steps)
        worded = known or r"[\\p{L}]+" in pre and r"[^\\s\\p{L}\\p{N}]+" in pre
        self.cuts_marks = self.cuts and harmless and worded and not any(re.fullmatch(PLAIN_TEXT, x) for x in specials)
        self.lowers = self.cuts_marks and any(s["type"] == "Lowercase" for s in steps)

    def pieces(self, text: str) -> list[str]:
        """The slow split, right for every text."""
        if not self.cuts:
            return [text]
        out = []
        for part in re.split(f"({self.special})", text):
            first, *rest = re.split(r" (?=\S)", part)
            out += [first, *((" " + x for x in rest) if self.keeps_space else rest)]
        return [x for x in out if x]

    def stems(self, pieces: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The pieces without a mark at their end, and that mark's place in `MARKS` or -1.

        Only where the tokenizer cuts there anyway. If it ignores case, the stems are in lower case.
        Far fewer of them are distinct.
        """
        marks = np.full(len(pieces), -1)
        if not self.cuts_marks:
            return pieces, marks
        plain = pc.match_substring_regex(pieces, PLAIN_WORD)
        stems = pc.ascii_rtrim(pc.ascii_lower(pieces) if self.lowers else pieces, MARKS)
        stems = pc.if_else(plain, stems, pieces)
        for i, mark in enumerate(MARKS):
            marks[pc.and_(plain, pc.ends_with(pieces, mark)).to_numpy(zero_copy_only=False)] = i
        return stems, marks

    def split(self, texts: pa.Array) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
        """For slices of the texts: their distinct pieces, and each text's piece numbers."""
        texts = pc.fill_null(texts.cast(pa.large_string()), "")
        size = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False)) // SLICE_BYTES
        edges = [0, *(np.flatnonzero(np.diff(size)) + 1).tolist(), len(texts)]
        for a, b in zip(edges, edges[1:]):
            if b > a:
                yield self._slice(texts.slice(a, b - a))

    def _slice(self, texts: pa.Array) -> tuple[pa.Array, list[np.ndarray]]:
        codes: list[np.ndarray] = [np.empty(0, np.int64)] * len(texts)
        if not self.cuts:
            slow = np.ones(len(texts), bool)
        elif self.slow is None:
            slow = np.zeros(len(texts), bool)
        else:
            slow = pc.match_substring_regex(texts, self.slow).to_numpy(zero_copy_only=False)
        fast = np.flatnonzero(~slow)
        pieces = pa.array([], pa.large_string())
        if len(fast):
            parts = pc.split_pattern(texts.take(pa.array(fast)), " ")
            ends = parts.offsets.to_numpy() - parts.offsets[0].as_py()
            flat = parts.flatten()
            found = flat.dictionary_encode()
            number = found.indices.to_numpy().astype(np.int64)
            pieces = found.dictionary
            if self.keeps_space:
                first = flat.take(pa.array(ends[:-1])).dictionary_encode()
                number[ends[:-1]] = len(pieces) + first.indices.to_numpy()
                nothing, space = (pa.scalar(x, pa.large_string()) for x in ("", " "))
                spaced = pc.binary_join_element_wise(nothing, pieces, space)
                pieces = pa.concat_arrays([spaced, first.dictionary])
            for i, a, b in zip(fast.tolist(), ends.tolist(), ends[1:].tolist()):
                codes[i] = number[a:b]
        known: dict[str, int] = {}
        for i in np.flatnonzero(slow).tolist():
            codes[i] = np.array([known.setdefault(x, len(pieces) + len(known))
                                 for x in self.pieces(texts[i].as_py())], np.int64)
        return pa.concat_arrays([pieces, pa.array(list(known), pa.large_string())]), codes


def expand(codes: np.ndarray, sizes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Indices of the values of all codes in a row, given where each code's values lie."""
    n = sizes[codes]
    return np.repeat(starts[codes] - (np.cumsum(n) - n), n) + np.arange(int(n.sum()))


class TextEncoder:
    """Token ids of whole texts; each distinct piece of a slice of texts is encoded once.

    The first `most` pieces, which hold nearly all common words, are remembered for later texts.
    """

    def __init__(self, path: str, most: int = 250_000):
        self.tokenizer, self.splitter, self.most = load_tokenizer(path), PieceSplitter(path), most
        self.known = pa.array(list(MARKS), pa.large_string())
        self.sizes, self.values = self._encode(self.known)

    def _encode(self, pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        sizes, values = [], array("I")
        for at in range(0, len(pieces), 10_000):
            for e in self.tokenizer.encode_batch_fast(pieces[at:at + 10_000].to_pylist(), add_special_tokens=False):
                ids = e.ids
                sizes.append(len(ids))
                values.extend(ids)
        return np.array(sizes, np.int64), np.array(values, np.uint32)

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text in turn, as the tokenizer gives them without special tokens."""
        for pieces, codes in self.splitter.split(texts):
            stems, marks = self.splitter.stems(pieces)
            found = stems.dictionary_encode()
            row = pc.index_in(found.dictionary, value_set=self.known)
            new = found.dictionary.filter(row.is_null())
            row = pc.fill_null(row, -1).to_numpy().astype(np.int64)
            row[row < 0] = len(self.known) + np.arange(len(new))
            more, ids = self._encode(new)
            sizes, values = np.concatenate([self.sizes, more, [0]]), np.concatenate([self.values, ids])
            # A piece is its stem and its mark; without a mark, the last row, which has no ids.
            parts = np.stack([row[found.indices.to_numpy()], marks], axis=1)
            piece_values = values[expand(parts.ravel() % len(sizes), sizes, np.cumsum(sizes) - sizes)]
            piece_sizes = sizes[parts].sum(axis=1)
            keep = max(min(self.most - len(self.known), len(new)), 0)
            if keep:
                self.known = pa.concat_arrays([self.known, new[:keep]])
                self.sizes = sizes[:len(self.known)]
                self.values = values[:int(self.sizes.sum())]
            starts = np.cumsum(piece_sizes) - piece_sizes
            for code in codes:
                yield piece_values[expand(code, piece_sizes, starts)]


_encoders: dict[str, TextEncoder] = {}


def shared_encoder(path: str) -> TextEncoder:
    """One encoder per Python worker, kept between its tasks.

    Spark already runs a worker per core, so unless the environment asks for them the tokenizer
    gets no threads of its own, which would mostly wait for each other.
    """
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    if path not in _encoders:
        _encoders[path] = TextEncoder(path)
    return _encoders[path]
