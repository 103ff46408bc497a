"""Token ids of texts under a byte-level BPE tokenizer, word by word.

Such a tokenizer splits a text into words, each with the space before it, and encodes
every word alone.  Words repeat, so each task encodes a word once and looks it up from
then on.  It also splits letters from punctuation, so ``word`` and ``word.`` share their
first ids.
"""

from __future__ import annotations

import os
import re
from array import array
from collections.abc import Callable, Iterator

import numpy as np

from captionprep.llm.worker_memory import kept_between_tasks

CACHED_WORDS = 400_000  # kept in each Python worker
LATEST_WORDS = 100_000  # kept besides, until as many others have come
_LONGEST = 64  # characters; longer words seldom come again

_TWO_SPACES = re.compile(r" (?:(?=\s)|(?<=\s ))")
# Places before which any text may be cut: a single space between two visible characters.
_CUT = re.compile(r"(?<=\S)(?= \S)")
# Letters or digits with marks behind them, perhaps twice with a new line between: the tokenizer
# splits these between the groups and nowhere else.  An apostrophe can start a word, so it is left out.
_LETTERS = r"(?:[A-Za-z\u00C0-\u00D6\u00D8-\u00F6\u00F8-\u017F]+|[0-9]+)"
_MARKS = r"([!-&(-/:-@\[-`{-~]*)"
_PLAIN = re.compile(rf"( ?{_LETTERS}){_MARKS}(?:(\n)({_LETTERS}){_MARKS})?")
# Its files write a space, and the bytes of the letters above, as these letters.
_SHOWN = {32: 0x120} | {byte: 0x100 + i for i, byte in enumerate([*range(33), *range(127, 161), 173])}


def words_of(text: str) -> list[str]:
    """``text`` cut before every space that has no other white space beside it."""
    if "\0" in text or _TWO_SPACES.search(text):
        return _CUT.split(text)
    return text.replace(" ", "\0 ").split("\0")


class _Known(dict):
    """Ids of words, as the bytes of an array; a word is encoded when it is first looked up.

    The first words stay.  Of those that come when there is no more room, the latest are kept.
    """

    def __init__(self, tokenizer, code: str):
        super().__init__({"": b""})
        self._latest: dict[str, bytes] = {}
        self._encode, self._merge, self._code = tokenizer.encode_batch_fast, tokenizer.model.tokenize, code

    def __missing__(self, word: str) -> bytes:
        ids = self._latest.get(word)
        if ids is None:
            ids = self._ids(word)
            if len(word) <= _LONGEST:
                if len(self) < CACHED_WORDS:
                    self[word] = ids
                else:
                    if len(self._latest) >= LATEST_WORDS:
                        self._latest.clear()
                    self._latest[word] = ids
        return ids

    def _ids(self, word: str) -> bytes:
        plain = _PLAIN.fullmatch(word)
        if not plain:
            return array(self._code, self._encode([word], add_special_tokens=False)[0].ids).tobytes()
        letters, marks, line, more_letters, more_marks = plain.groups("")
        if letters != word:
            return self[letters] + self[marks] + self[line] + self[more_letters] + self[more_marks]
        shown = word.replace(" ", "\u0120") if word.isascii() else word.encode().decode("latin-1").translate(_SHOWN)
        return array(self._code, [token.id for token in self._merge(shown)]).tobytes()


@kept_between_tasks
def word_encoder(tokenizer_json: str, dtype: str) -> Callable[[Iterator[str]], Iterator[bytes]]:
    """A function from texts to their token ids, as the bytes of an array of ``dtype``.

    A Python worker keeps it, with the words it knows, for all tasks that it runs.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a task on each core already
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.model._resize_cache(0)  # words are remembered here, whole
    known = _Known(tokenizer, np.dtype(dtype).char)

    def encode(texts: Iterator[str]) -> Iterator[bytes]:
        for text in texts:
            yield b"".join(map(known.__getitem__, words_of(text)))

    return encode
