"""A linear-chain conditional random field that tags the tokens of a text as secret or not.

Each token is scored for the tags outside, begin and inside from its shape, from the words around
it and from what kind of file it stands in; neighbouring tags are scored together.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np

OUTSIDE, BEGIN, INSIDE = range(3)
TOKEN = re.compile(r"[\w+/.-]+|[^\w\s+/.-]+")
# Tokens of context on either side whose words count, nearest first.
BEFORE, AFTER = 3, 1
CONTEXT_WORDS = 400
FILE_KINDS = 8
REMEMBERED_TOKENS = 1_000_000

_SHAPES = 7 * 3 * 2**5
# Where letters, capitals and digits follow one another within a token.
CHANGE = re.compile(r"[a-z](?=[A-Z0-9])|[A-Z](?=[0-9])|[0-9](?=[A-Za-z])")


def token_shape(token: str) -> int:
    """Length class, whether none, some or all are digits, kinds of characters, whether it could be hexadecimal, and whether they often change."""
    length = sum(len(token) >= bound for bound in (4, 8, 12, 16, 24, 40))
    digits = sum(map(str.isdigit, token))
    share = 0 if not digits else 1 if digits < len(token) else 2
    flags = (
        token != token.lower(),
        token != token.upper(),
        not token.isalnum(),
        not token.strip("0123456789abcdef"),
        share == 1 and 8 * len(CHANGE.findall(token)) >= len(token),
    )
    return (length * 3 + share) * 32 + sum(flag << at for at, flag in enumerate(flags))


@dataclass
class SecretTagger:
    """Weights of the field; ``words`` numbers the context words that have weights, 0 is any other."""

    words: dict[str, int]
    shape: np.ndarray = field(default_factory=lambda: np.zeros((_SHAPES, 3)))
    context: np.ndarray = field(default_factory=lambda: np.zeros((BEFORE + AFTER, CONTEXT_WORDS + 1, 3)))
    file: np.ndarray = field(default_factory=lambda: np.zeros((FILE_KINDS, 3)))
    step: np.ndarray = field(default_factory=lambda: np.zeros((3, 3)))
    codes: dict[str, int] = field(default_factory=dict, repr=False)

    def encode(self, tokens: list[str]) -> np.ndarray:
        """Shape and context word of each token in one number."""
        known = self.codes
        if len(known) > REMEMBERED_TOKENS:
            known.clear()
        for token in set(tokens).difference(known):
            known[token] = token_shape(token) * (CONTEXT_WORDS + 1) + self.words.get(token.lower(), 0)
        return np.fromiter(map(known.__getitem__, tokens), dtype=np.int64, count=len(tokens))

    def scores(self, codes: np.ndarray, kind: int) -> np.ndarray:
        """Score of each token for each tag, without its neighbours' tags."""
        shapes, words = np.divmod(codes, CONTEXT_WORDS + 1)
        out = self.shape[shapes] + self.file[kind]
        for at, offset in enumerate(_offsets()):
            near = np.zeros_like(words)
            if offset < 0:
                near[-offset:] = words[:offset]
            else:
                near[:-offset] = words[offset:]
            out += self.context[at][near]
        return out

    def tag(self, codes: np.ndarray, kind: int) -> np.ndarray:
        """The best tag sequence of a whole text, as Viterbi's algorithm finds it.

        A token whose score for outside leads by more than two changes of neighbouring tags can
        cost is outside on the best path. Such tokens cut the text into short runs, and only those
        are decoded step by step.
        """
        tags = np.zeros(len(codes), dtype=np.int8)
        if not len(codes):
            return tags
        scores = self.scores(codes, kind)
        lead = scores[:, OUTSIDE] - scores[:, BEGIN:].max(axis=1)
        unsure = np.flatnonzero(lead <= 2 * (self.step.max() - self.step.min()))
        if len(unsure):
            for run in np.split(unsure, np.flatnonzero(np.diff(unsure) > 1) + 1):
                first, last = int(run[0]), int(run[-1]) + 1
                tags[first:last] = self._decode(scores[first:last], first > 0, last < len(codes))
        return tags

    def _decode(self, scores: np.ndarray, after_outside: bool, before_outside: bool) -> list[int]:
        best, back = scores[0] + (self.step[OUTSIDE] if after_outside else 0), []
        for row in scores[1:]:
            paths = best[:, None] + self.step
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + row
        tag = int((best + (self.step[:, OUTSIDE] if before_outside else 0)).argmax())
        out = [tag]
        for choices in reversed(back):
            out.append(tag := int(choices[tag]))
        return out[::-1]


def _offsets() -> list[int]:
    return [-distance for distance in range(1, BEFORE + 1)] + list(range(1, AFTER + 1))


def file_kind(text: str) -> int:
    """What a text looks like as a file: how full it is of assignments, quotes and short lines."""
    assignments = 100 * (text.count("=") + text.count(":")) > len(text)
    quoted = 100 * text.count('"') > len(text)
    short_lines = 60 * text.count("\n") > len(text)
    return assignments + 2 * quoted + 4 * short_lines


def fit(windows: list[tuple[list[str], list[int], int]], steps: int = 60, penalty: float = 0.02) -> SecretTagger:
    """Fit the weights to tagged token windows (tokens, tags, file kind) by maximum likelihood.

    Without any window, or without any secret among them, every token is outside.
    """
    near = Counter()
    for tokens, tags, _ in windows:
        for at in np.flatnonzero(tags).tolist():
            near.update(token.lower() for token in tokens[max(0, at - BEFORE) : at + AFTER + 1] if len(token) < 24)
    words = {word: number for number, (word, _) in enumerate(sorted(near.items(), key=lambda x: (-x[1], x[0]))[:CONTEXT_WORDS], 1)}
    model = SecretTagger(words)
    model.shape[:, OUTSIDE] = 1.0
    if not near:
        return model

    # All windows side by side, each followed by tokens that count for nothing.
    width = max(len(tokens) for tokens, _, _ in windows)
    real = np.zeros((len(windows), width), dtype=bool)
    gold = np.zeros((len(windows), width), dtype=int)
    used = np.zeros((len(windows), width, 2 + BEFORE + AFTER), dtype=int)
    sizes = [_SHAPES, FILE_KINDS] + [CONTEXT_WORDS + 1] * (BEFORE + AFTER)
    starts = np.cumsum([0, *sizes])
    for row, (tokens, tags, kind) in enumerate(windows):
        shapes, numbers = np.divmod(model.encode(tokens), CONTEXT_WORDS + 1)
        n = len(tokens)
        real[row, :n], gold[row, :n], used[row, :n, 0], used[row, :n, 1] = True, tags, shapes, starts[1] + kind
        for at, offset in enumerate(_offsets()):
            moved = np.zeros(n, dtype=int)
            for token in range(n):
                if 0 <= token + offset < n:
                    moved[token] = numbers[token + offset]
            used[row, :n, 2 + at] = starts[2 + at] + moved
    weights, step = np.zeros((starts[-1], 3)), np.zeros((3, 3))
    weights[:_SHAPES, OUTSIDE] = 1.0
    prior = weights.copy()
    pairs = real[:, 1:]
    gold_step = np.zeros((3, 3))
    np.add.at(gold_step, (gold[:, :-1][pairs], gold[:, 1:][pairs]), 1)
    moments = [np.zeros_like(weights), np.zeros_like(weights), np.zeros_like(step), np.zeros_like(step)]
    for turn in range(1, steps + 1):
        scores = weights[used].sum(axis=2)
        tag_share, step_share = _marginals(scores, step, real)
        wrong = -tag_share
        np.put_along_axis(wrong, gold[:, :, None], np.take_along_axis(wrong, gold[:, :, None], 2) + 1, 2)
        wrong[~real] = 0
        slope = -penalty * (weights - prior)
        for part in range(used.shape[2]):
            for tag in range(3):
                slope[:, tag] += np.bincount(used[:, :, part].ravel(), wrong[:, :, tag].ravel(), len(weights))
        slopes = slope, gold_step - step_share - penalty * step
        for value, slope, mean, square in ((weights, slopes[0], *moments[:2]), (step, slopes[1], *moments[2:])):
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope**2 - square)
            value += 0.2 * (mean / (1 - 0.9**turn)) / (np.sqrt(square / (1 - 0.99**turn)) + 1e-6)
    model.shape, model.file = weights[:_SHAPES], weights[starts[1] : starts[2]]
    model.context = weights[starts[2] :].reshape(BEFORE + AFTER, CONTEXT_WORDS + 1, 3)
    model.step = step
    model.codes = {}
    return model


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.log(np.exp(values - top).sum(axis=axis)) + top.squeeze(axis)


def _marginals(scores: np.ndarray, step: np.ndarray, real: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Probability of each tag at each token, and expected number of each pair of neighbouring tags."""
    windows, width, _ = scores.shape
    ahead, behind = np.zeros_like(scores), np.zeros_like(scores)
    ahead[:, 0] = scores[:, 0]
    for at in range(1, width):
        reached = _log_sum(ahead[:, at - 1, :, None] + step, 1) + scores[:, at]
        ahead[:, at] = np.where(real[:, at, None], reached, ahead[:, at - 1])
    for at in range(width - 2, -1, -1):
        reached = _log_sum(step + (scores[:, at + 1] + behind[:, at + 1])[:, None, :], 2)
        behind[:, at] = np.where(real[:, at + 1, None], reached, 0)
    whole = _log_sum(ahead[:, -1], 1)
    share = np.exp(ahead + behind - whole[:, None, None])
    both = ahead[:, :-1, :, None] + step + (scores + behind)[:, 1:, None, :] - whole[:, None, None, None]
    return share, np.where(real[:, 1:, None, None], np.exp(both), 0).sum(axis=(0, 1))
