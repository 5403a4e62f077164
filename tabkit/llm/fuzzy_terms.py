"""Spot lexicon terms in text, misspelled ones included.

The lexicon is a trie. Its intersection with the Levenshtein automata of its
own terms is turned into one deterministic automaton, which then runs over all
words of a text at the same time, one character a step; most words leave it
after two or three.
"""

from __future__ import annotations

import numpy as np

#: A term written as ``stem*`` also matches longer words that begin with it.
STEM = "*"


def code_points(text: str) -> np.ndarray:
    """The code points of a text in lower case, keeping one for each character."""
    lower = text.lower()
    return np.frombuffer((lower if len(lower) == len(text) else "".join(c.lower()[0] for c in text)).encode("utf-32-le"), "<u4")


class TermAutomaton:
    """Deterministic automaton for terms and words within one edit of the longer ones.

    Terms of fewer than ``fuzzy_from`` characters match only as written. One edit is
    a character inserted, left out, replaced, or swapped with the next. In a word
    that begins with a stem, the edit is within the stem; any ending may follow.
    """

    def __init__(self, terms: list[str], fuzzy_from: int = 5):
        self.terms = terms
        alphabet = sorted({c for t in terms for c in t.removesuffix(STEM)})
        self.classes = np.zeros(max(map(ord, alphabet), default=0) + 2, np.int32)
        for number, char in enumerate(alphabet, 1):
            self.classes[ord(char)] = number
        spelled = [t.removesuffix(STEM) for t in terms]
        stems = [t.endswith(STEM) for t in terms]
        edits = [int(len(t) >= fuzzy_from) for t in spelled]

        def step(state: frozenset, char: str) -> frozenset:
            """Items are a term, the characters read of it, edits left, and the character a swap still owes."""
            after = set()
            for term, at, left, owed in state:
                word = spelled[term]
                if owed:
                    if char == owed:
                        after.add((term, at, left, ""))
                    continue
                if at == len(word) and stems[term]:
                    after.add((term, at, left, ""))
                    continue
                if at < len(word) and word[at] == char:
                    after.add((term, at + 1, left, ""))
                if left:
                    after.add((term, at, left - 1, ""))  # inserted
                    if at < len(word):
                        after.add((term, at + 1, left - 1, ""))  # replaced
                    if at + 1 < len(word) and word[at + 1] == char:
                        after.add((term, at + 2, left - 1, ""))  # left out
                        after.add((term, at + 2, left - 1, word[at]))  # swapped
            return frozenset(after)

        start = frozenset((i, 0, e, "") for i, e in enumerate(edits))
        states, rows, queue = {frozenset(): 0, start: 1}, [[0] * (len(alphabet) + 1)], [start]
        accepts = [(-1, False)]
        for state in queue:
            row = []
            for char in ["\0", *alphabet]:
                to = step(state, char)
                if to not in states:
                    states[to] = len(states)
                    queue.append(to)
                row.append(states[to])
            rows.append(row)
            ends = [
                (edits[t] - left + (len(spelled[t]) - at), t)
                for t, at, left, owed in state
                if not owed and len(spelled[t]) - at <= left
            ]
            accepts.append((min(ends)[1], min(ends)[0] > 0) if ends else (-1, False))
        self.next = np.array(rows, np.int32)
        self.term = np.array([t for t, _ in accepts], np.int32)
        self.misspelled = np.array([m for _, m in accepts], bool)

    def find(self, chars: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Words of ``chars`` that match: their number, the term's number, and whether the spelling differs."""
        kinds = self.classes[np.minimum(chars, len(self.classes) - 1)]
        word, state, at = np.arange(len(starts)), np.ones(len(starts), np.int32), starts.copy()
        found = [(np.empty(0, np.int64), np.empty(0, np.int32))]
        while len(word):
            over = at == ends[word]
            match = over & (self.term[state] >= 0)
            found.append((word[match], state[match]))
            word, state, at = word[~over], state[~over], at[~over]
            state = self.next[state, kinds[at]]
            alive = state > 0
            word, state, at = word[alive], state[alive], at[alive] + 1
        words, states = (np.concatenate(x) for x in zip(*found))
        return words, self.term[states], self.misspelled[states]
