"""Token ids of whole texts under a BPE vocabulary with word ends.

The tokenizer file asks for: special strings cut out first, then NFC, lower
case, white space dropped, and a split into contractions, letter runs, single
digits and symbol runs. Texts are split as Arrow columns and every distinct
word is encoded once, since words repeat far more than texts do.
"""

from __future__ import annotations

import json
import re
import unicodedata
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

# What ends a run of letters: a digit, a contraction or a run of symbols, on
# lower-cased text. \p{Z}, the controls 9 to 13 and 0x85 are white space.
BREAK = r"(\p{N}|'(?:s|t|re|ve|m|ll|d)|[^\p{Z}\t-\r\x{85}\p{L}\p{N}]+)"
WIDE_SPACE = r"[\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]"


def split_words(texts: pa.Array) -> pa.ListArray:
    """Words of each text, with empty strings where spaces meet an edge."""
    texts = pa.array([unicodedata.normalize("NFC", text) for text in texts.to_pylist()],
                     pa.string())
    # The one capital whose lower case is two characters.
    texts = pc.utf8_lower(pc.replace_substring(texts, "İ", "i̇"))
    texts = pc.replace_substring_regex(texts, WIDE_SPACE, " ")
    return pc.ascii_split_whitespace(pc.replace_substring_regex(texts, BREAK, r" \1 "))


def with_new_letters(texts: pa.Array) -> list[int]:
    """Texts with characters that Python's Unicode tables do not know yet. The
    first such code point is U+0378."""
    wide = pc.match_substring_regex(texts, r"[^\x00-\x{377}]").to_numpy(zero_copy_only=False)
    return [i for i in np.flatnonzero(wide).tolist()
            if any(unicodedata.category(letter) == "Cn" for letter in set(texts[i].as_py()))]


def gather_runs(values: np.ndarray, sizes: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Join runs of ``values`` (run i has ``sizes[i]`` entries) in the order
    of ``chosen``, which names runs and may repeat them."""
    starts, size = np.cumsum(sizes) - sizes, sizes[chosen]
    ends = np.cumsum(size)
    return values[np.repeat(starts[chosen] - (ends - size), size)
                  + np.arange(ends[-1] if len(ends) else 0)]


class TextEncoder:
    """Encodes columns of texts with an encoder of distinct words.

    The table of known words is emptied once it holds ``limit`` entries; that
    bounds memory and never changes a result.
    """

    def __init__(self, path: str, encode_words: Callable[[dict], Callable],
                 limit: int = 300_000):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        kinds = [step["type"] for step in spec["normalizer"]["normalizers"]]
        if kinds != ["NFC", "Replace", "Lowercase"] or \
                spec["model"].get("end_of_word_suffix") != "</w>":
            raise ValueError(f"{path} is not a lower-casing BPE vocabulary with word ends")
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.library = Tokenizer.from_str(json.dumps(spec))
        self.encode_words, self.limit = encode_words(spec), limit
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Lists of int32 ids, one for each text; no text may be null."""
        special = np.zeros(len(texts), dtype=bool)
        for name in self.special:
            special |= pc.match_substring(texts, name).to_numpy(zero_copy_only=False)
        if not special.any():
            return self._encode(texts)
        # Texts with special strings are encoded part by part between them.
        rows = np.flatnonzero(special)
        parts = [self.cut.split(text) for text in texts.take(pa.array(rows)).to_pylist()]
        flat = [part for row in parts for part in row]
        ids = iter(self._encode(pa.array(["" if p in self.special else p for p in flat],
                                         texts.type)).to_pylist())
        whole = pa.array([[i for part, found in zip(row, ids)
                           for i in ([self.special[part]] if part in self.special else found)]
                          for row in parts], pa.list_(pa.int32()))
        order = np.arange(len(texts))
        order[rows] = len(texts) + np.arange(len(rows))
        return pa.concat_arrays([self._encode(texts), whole]).take(pa.array(order))

    def _library_words(self, text: str) -> list[str]:
        text = self.library.normalizer.normalize_str(text)
        return [text[a:b] for _, (a, b) in self.library.pre_tokenizer.pre_tokenize_str(text)]

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        split = split_words(texts)
        new = with_new_letters(texts)
        if new:
            # The library has newer tables, so it splits these texts itself.
            words = split.to_pylist()
            for i in new:
                words[i] = self._library_words(texts[i].as_py())
            split = pa.array(words, split.type)
        coded = split.flatten().dictionary_encode()
        words = coded.dictionary.to_pylist()
        if len(self.known) > self.limit:
            self.known = {"": b""}
        new = [word for word in words if word not in self.known]
        if new:
            found = self.encode_words(new)
            self.known.update(zip(new, [ids.astype("<i4").tobytes() for ids in found]))
        raw = [self.known[word] for word in words]
        sizes = np.array([len(ids) // 4 for ids in raw], dtype=np.int64)
        chosen = coded.indices.to_numpy()
        ids = gather_runs(np.frombuffer(b"".join(raw), dtype="<i4"), sizes, chosen)
        ends = np.concatenate([[0], np.cumsum(sizes[chosen])])
        offsets = split.offsets.to_numpy() - split.offsets[0].as_py()
        return pa.ListArray.from_arrays(pa.array(ends[offsets].astype(np.int32)), pa.array(ids))
