"""Ids of a lower-case BPE vocabulary with word ends, for many texts at once.

Texts mostly repeat the same chunks between white space. So a batch is cut at white space, every
distinct chunk is cut into words and merged once, and the ids are dealt out to the texts again.
"""

from __future__ import annotations

from unicodedata import normalize

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from basketindex.llm.byte_pairs import NUMBER, Vocabulary, _classes, _ranges, split_words


class WordVocabulary(Vocabulary):
    """A BPE file whose words are letters, single digits or other signs, and end in a marked token.

    Equal to the ``tokenizers`` library for files that normalise by NFC and lower case and drop white space.
    """

    def __init__(self, path: str):
        super().__init__(path)
        with open(path, encoding="utf-8") as file:
            self.file = file.read()
        known = Tokenizer.from_str(self.file)
        suffix = known.model.end_of_word_suffix or ""
        char_of = {int(i): known.id_to_token(int(i)) for i in self.first}
        # From 256 on: the same bytes at the end of a word.
        self.first = np.concatenate((self.first, [known.token_to_id(char_of[int(i)] + suffix) for i in self.first]))
        self._library = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_library": None}

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Token ids of all texts one after the other, and how many each text has; nulls have none."""
        cut = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        listed = cut.flatten().dictionary_encode()
        ids, counts = self._encode_chunks(listed.dictionary)
        chunk = listed.indices.to_numpy()
        counted = counts[chunk]
        sums = np.concatenate(([0], np.cumsum(counted)))
        offsets = cut.offsets.to_numpy() - cut.offsets[0].as_py()
        return ids[_ranges((np.cumsum(counts) - counts)[chunk], counted)], np.diff(sums[offsets])

    def _encode_chunks(self, chunks: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The same for chunks without ASCII white space."""
        special = pc.match_substring(chunks, "<|").to_numpy(zero_copy_only=False)
        plain = pc.string_is_ascii(chunks).to_numpy(zero_copy_only=False)
        lower = pc.ascii_lower(chunks)
        odd = np.flatnonzero(~plain | special)
        if len(odd):
            # Letter by letter: a lower-case sigma doesn't depend on its place here.
            folded = ["" if special[i] else "".join(map(str.lower, normalize("NFC", chunk)))
                      for i, chunk in zip(odd.tolist(), chunks.take(pa.array(odd)).to_pylist(), strict=True)]
            mask = np.zeros(len(chunks), bool)
            mask[odd] = True
            lower = pc.replace_with_mask(lower, pa.array(mask), pa.array(folded, lower.type))
        offsets = np.frombuffer(lower.buffers()[1], np.int64)[lower.offset: lower.offset + len(lower) + 1]
        data = np.frombuffer(lower.buffers()[2] or b"", np.uint8)[offsets[0]: offsets[-1]]
        offsets = offsets - offsets[0]
        start, end, row, _ = split_words(data, offsets, {})
        code = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), np.uint32)
        kind = _classes()[code]
        lead = np.flatnonzero((data & 0xC0) != 0x80)
        # A digit is a word of its own; white space beyond ASCII is none.
        new = np.zeros(len(data) + 1, bool)
        new[start] = new[end] = True
        new[lead[kind == NUMBER]] = True
        word = np.cumsum(new[:-1])
        last = np.append(word[1:] != word[:-1], True)[: len(data)]
        kept = np.repeat(kind != 3, np.diff(lead, append=len(data)))
        ids, of = self.merge((data.astype(np.int64) + 256 * last)[kept], word[kept])
        begin = np.flatnonzero(new[:-1])
        rows = (np.searchsorted(offsets, begin, "right") - 1)[of - 1]
        counts = np.bincount(rows, minlength=len(chunks))
        if special.any():
            ids, counts = self._with_library(chunks, np.flatnonzero(special), ids, counts)
        return ids, counts

    def _with_library(self, chunks: pa.Array, special: np.ndarray, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Put in the ids of the few chunks that may hold special tokens."""
        if self._library is None:
            self._library = Tokenizer.from_str(self.file)
        found = [np.array(self._library.encode(x, add_special_tokens=False).ids, np.int64) for x in chunks.take(pa.array(special)).to_pylist()]
        at = (np.cumsum(counts) - counts)[special]
        ids = np.insert(ids, np.repeat(at, [len(x) for x in found]), np.concatenate(found))
        counts = counts.copy()
        counts[special] = [len(x) for x in found]
        return ids, counts
