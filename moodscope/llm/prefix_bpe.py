"""Byte-pair encoding by dynamic programming over prefixes.

The usual way merges the best pair again and again. Here an automaton finds every vocabulary
token that ends at each position, and of these the encoding of that prefix ends with exactly
one: the one that may follow the last token of the prefix before it. Which tokens may be
neighbours depends on the two alone. So one pass stores a last token for each prefix, and the
stored tokens lead back from the end to the exact result.
"""

from __future__ import annotations

import json
import math
import re

import ahocorasick

#: Stands for the end of a word inside the automaton; no symbol of a vocabulary contains it.
WORD_END = ""
#: Pair decisions kept before they are forgotten.
KNOWN_PAIRS = 1_000_000


class PrefixEncoder:
    """Encodes and decodes words as the tokenizer library does for the same definition.

    ``definition`` is the text of a tokenizer file with a BPE model that marks word ends, byte
    symbols, no decoder, and added tokens that are plain strings. Normalising a text and
    cutting it into words are left to the library's own steps.
    """

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        rules = json.loads(definition)
        model, suffix = rules["model"], rules["model"]["end_of_word_suffix"]
        if rules["decoder"] or not suffix or model["continuing_subword_prefix"] or model["dropout"] or model["ignore_merges"]:
            raise ValueError("only a BPE model with word ends and without a decoder is supported")
        library = Tokenizer.from_str(definition)
        self.normalize, self.split = library.normalizer.normalize_str, library.pre_tokenizer.pre_tokenize_str
        self.added = {x["content"]: x["id"] for x in rules["added_tokens"]}
        if any(x["lstrip"] or x["rstrip"] or x["single_word"] or x["normalized"] for x in rules["added_tokens"]):
            raise ValueError("added tokens must be plain strings")
        self.added_pattern = re.compile("(" + "|".join(map(re.escape, sorted(self.added, key=len, reverse=True))) + ")") if self.added else None

        ids = model["vocab"]
        size = max([*ids.values(), *self.added.values()]) + 1
        self.texts = [""] * size
        for text, number in [*ids.items(), *self.added.items()]:
            self.texts[number] = text
        self.made = [-1] * size  # when the merge that makes a token happens; -1: a single symbol
        self.left, self.right = [0] * size, [0] * size
        self.merges: dict[tuple[int, int], int] = {}
        form = {ids[x]: x for x in ids if len(x) == 1} | {ids[x + suffix]: x + WORD_END for x in ids if len(x) == 1 and x + suffix in ids}
        for order, (a, b) in enumerate(x if isinstance(x, list) else x.split(" ") for x in model["merges"]):
            one, two, whole = ids[a], ids[b], ids[a + b]
            self.merges[one, two] = order
            if whole not in form:
                form[whole] = form[one] + form[two]
                self.made[whole], self.left[whole], self.right[whole] = order, one, two
        self.pairs: dict[tuple[int, int], bool] = {}
        reached: set[int] = set()
        self.automaton = ahocorasick.Automaton()
        for number in sorted(form, key=self.made.__getitem__):
            one, two, order = self.left[number], self.right[number], self.made[number]
            if order < 0 or one in reached and two in reached and self._apart(one, two, order):
                reached.add(number)  # other tokens never come out of the merges
                self.automaton.add_word(form[number], (number, len(form[number])))
        self.automaton.make_automaton()
        self.marks = {x: self.encode(x) for x in ".," if [y for y, _ in self.split(self.normalize(f"ab{x}"))] == ["ab", x]}

    def _apart(self, a: int, b: int, until: float = math.inf) -> bool:
        """Whether no merge before ``until`` joins a part of token ``a`` with one of its neighbour ``b``.

        Both tokens are taken apart again, the later merge first. The two parts that touch exist
        until the merge last undone; a merge of them before that would have crossed the border.
        Of equal merges the one further left comes first.
        """
        merges, made = self.merges, self.made
        while True:
            if merges.get((a, b), math.inf) < until:
                return False
            if made[a] > made[b]:
                until, a = made[a], self.right[a]
            elif made[b] >= 0:
                until, b = made[b] + 1, self.left[b]
            else:
                return True

    def encode_symbols(self, symbols: str) -> list[int]:
        """The ids of one pre-token, given as byte symbols."""
        length, pairs = len(symbols) + 1, self.pairs
        last, starts = [-1] * (length + 1), [0] * (length + 1)
        for end, (token, size) in self.automaton.iter(symbols + WORD_END):
            end += 1
            if last[end] >= 0:
                continue
            start = end - size
            if start:
                before = last[start]
                if before < 0:
                    continue
                apart = pairs.get((before, token))
                if apart is None:
                    if len(pairs) >= KNOWN_PAIRS:
                        pairs.clear()
                    apart = pairs[before, token] = self._apart(before, token)
                if not apart:
                    continue
            last[end], starts[end] = token, start
        out = []
        while length:
            out.append(last[length])
            length = starts[length]
        out.reverse()
        return out

    def encode(self, text: str) -> list[int]:
        """The ids of a text, without special tokens added; their strings in it count as themselves."""
        out: list[int] = []
        for part in self.added_pattern.split(text) if self.added_pattern and any(x in text for x in self.added) else (text,):
            if part in self.added:
                out.append(self.added[part])
            elif part:
                for symbols, _ in self.split(self.normalize(part)):
                    out += self.encode_symbols(symbols)
        return out

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """``encode`` for many words at once.

        Words of letters, with or without a full stop or comma behind, go through the library's
        steps together: such a word is one pre-token, and its last mark is another.
        """
        stems = list(dict.fromkeys(x for word in words if (x := word[:-1] if word[-1:] in self.marks else word).isalpha()))
        pieces = self.split(self.normalize(" ".join(stems)))
        known = {stem: self.encode_symbols(x[0]) for stem, x in zip(stems, pieces)} if len(pieces) == len(stems) else {}
        out = []
        for word in words:
            if word in known:
                out.append(known[word])
            elif word[-1:] in self.marks and word[:-1] in known:
                out.append(known[word[:-1]] + self.marks[word[-1]])
            else:
                out.append(self.encode(word))
        return out

    def decode(self, ids: list[int]) -> str:
        return " ".join([self.texts[x] for x in ids])
