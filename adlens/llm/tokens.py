"""Token ids of whole texts, with a tokenizer file of the ``tokenizers`` library."""

from __future__ import annotations

import os
from array import array
from functools import lru_cache
from unicodedata import normalize

#: The name of the vocabulary file looked for in the folder that TOKENIZER_DIR names.
DEFAULT_VOCABULARY = "word_bpe_49k.json"
#: Words a worker remembers before it starts afresh; bounds its memory, never its results.
CACHED_WORDS = 800_000
#: Longer words are encoded each time they occur.
CACHED_LENGTH = 64


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)


class WordEncoder:
    """Encodes texts word by word, remembering the ids of words it has met.

    The tokenizer must lower its input, drop white space, and split letters from
    punctuation before it merges, as the default vocabulary does: the ids of a
    text are then the ids of its words in order. Texts are cut at blanks and
    line feeds only; any other white space stays inside a word and is left to
    the tokenizer.
    """

    def __init__(self, path: str, end_id: int):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer
        self.tokenizer = Tokenizer.from_file(path)
        self.merge = self.tokenizer.model.tokenize
        self.end = array("I", [end_id]).tobytes()
        self.known: dict[str, bytes] = {"": b""}

    def encode(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers, the end id last. A null text is empty."""
        words = (text or "").replace("\n", " ").split(" ")
        new = set(words).difference(self.known)
        if len(self.known) > CACHED_WORDS:
            self.known, new = {"": b""}, set(words) - {""}
        if not new:
            return b"".join(map(self.known.__getitem__, words)) + self.end
        known, ids = self.known, self._encode_words(new)
        known.update(ids)
        found = b"".join(map(known.__getitem__, words)) + self.end
        for word in ids:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return found

    def _encode_words(self, words: set[str]) -> dict[str, bytes]:
        known, ids, marked, other = self.known, {}, [], []
        for word in words:
            stem = word[:-1] if word[-1] in ".,!" else word
            if not (stem.isascii() and stem.isalpha()):
                # Some letters normalise to a letter and a mark, which the tokenizer joins to the punctuation.
                if stem is word or not normalize("NFC", stem).lower().isalpha():
                    other.append(word)
                    continue
            elif stem.islower():  # one run of plain letters needs no normalising and no splitting
                if stem not in known and stem not in ids:
                    ids[stem] = array("I", [t.id for t in self.merge(stem)]).tobytes()
            else:
                lowered = stem.lower()
                if lowered not in known and lowered not in ids:
                    ids[lowered] = array("I", [t.id for t in self.merge(lowered)]).tobytes()
                ids[stem] = known.get(lowered) or ids[lowered]
            if stem is not word:
                marked.append(word)
        other += {w for word in marked for w in (word[:-1], word[-1]) if w not in known and w not in ids}
        for word, found in zip(other, self.tokenizer.encode_batch_fast(other, add_special_tokens=False)):
            ids[word] = array("I", found.ids).tobytes()
        for word in words:
            if word not in ids:
                ids[word] = known[word] if word in known else b"".join(
                    ids[part] if part in ids else known[part] for part in (word[:-1], word[-1]))
        return ids


@lru_cache(maxsize=2)
def encoder(path: str, end_id: int) -> WordEncoder:
    """The encoder of this process, shared by the tasks that a worker runs one after another."""
    return WordEncoder(path, end_id)
