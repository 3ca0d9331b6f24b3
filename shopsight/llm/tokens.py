"""Token ids of texts, word by word.

For a vocabulary that drops white space, the ids of a text are the ids of its words in order. Each
word is therefore encoded once per worker and looked up from then on, several times as fast as
encoding whole texts. The cache is emptied when it reaches a fixed number of words.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain
from pathlib import Path

import numpy as np
from tokenizers import Tokenizer

#: Ids are kept as little-endian 16-bit numbers, which vocabularies under 65,536 entries fit.
ID_TYPE = np.dtype("<u2")
MAX_CACHED_WORDS = 1_000_000
#: Texts looked up together, and words joined into one text for the tokenizer.
TEXTS_AT_ONCE = 256
WORDS_AT_ONCE = 200
WORD_END = "</w>"
SPECIAL = b"<|"


def word_vocabulary(folder: str | None = None) -> str:
    """Contents of the vocabulary file ``word_bpe_49k.json``; only the calling machine needs the file."""
    return Path(folder or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json").read_text(encoding="utf-8")


@lru_cache(maxsize=1)
def word_encoder(vocabulary: str) -> WordEncoder:
    """This process's encoder; a worker keeps the words that it learned for its next task."""
    return WordEncoder(vocabulary)


class WordEncoder:
    """Encodes UTF-8 texts with a vocabulary that drops white space and joins no words."""

    def __init__(self, vocabulary: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(vocabulary)
        if self.tokenizer.get_vocab_size() > np.iinfo(ID_TYPE).max + 1:
            raise ValueError("the vocabulary has more entries than 16-bit ids")
        self.known: dict[bytes, bytes] = {}
        self.ends_word = np.zeros(self.tokenizer.get_vocab_size(), bool)
        self.ends_word[[i for token, i in self.tokenizer.get_vocab().items() if token.endswith(WORD_END)]] = True

    def encode(self, texts: Iterable[bytes]) -> Iterator[bytes]:
        """The ids of each text, as bytes of ID_TYPE."""
        for some in batched(texts, TEXTS_AT_ONCE):
            # The vocabulary is lower-case; only special tokens tell the cases apart.
            split = [(text if SPECIAL in text else text.lower()).split() for text in some]  # at ASCII white space
            self._learn(set(chain.from_iterable(split)))
            for found in split:
                yield b"".join(map(self.known.__getitem__, found))

    def _learn(self, found: set[bytes]) -> None:
        if len(self.known) > MAX_CACHED_WORDS:
            self.known.clear()
        known = self.known
        new = found.difference(known)
        # A lone mark after a letter is a token of its own.
        marked = [w for w in new if w[-1:] in (b".", b",") and w[-2:-1].isalpha()]
        plain = new.difference(marked).union([w[:-1] for w in marked], (b".", b",")).difference(known)
        letters, others = [], []
        for word in plain:
            text = word.decode("utf-8", "replace")
            (letters if text.isalpha() else others).append((word, text))
        for part in batched(letters, WORDS_AT_ONCE):
            ids = self._ids([" ".join(text for _, text in part)])[0]
            cuts = np.flatnonzero(self.ends_word[ids]) + 1
            if len(cuts) == len(part):  # one token of the text ends each word
                data, ends = ids.tobytes(), (cuts * ID_TYPE.itemsize).tolist()
                known.update((w, data[a:b]) for (w, _), a, b in zip(part, [0, *ends], ends))
            else:
                others.extend(part)
        known.update((w, ids.tobytes()) for (w, _), ids in zip(others, self._ids([text for _, text in others])))
        known.update((w, known[w[:-1]] + known[w[-1:]]) for w in marked)

    def _ids(self, texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, ID_TYPE) for e in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
