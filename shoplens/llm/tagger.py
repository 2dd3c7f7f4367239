"""A small linear-chain conditional random field in numpy."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

Chain = list[list[str]]  # the features of each token


def _log_sum(values: np.ndarray, axis: int) -> np.ndarray:
    top = values.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))


@dataclass
class Tagger:
    """Weights of features per tag and of tag transitions; unknown features weigh nothing."""

    tags: list[str]
    features: dict[str, int]
    weights: np.ndarray  # [features, tags]
    moves: np.ndarray  # [tags + 1, tags]; the last row holds the chain's start

    def scores(self, chains: list[Chain]) -> np.ndarray:
        """Tag scores [chains, tokens, tags] of chains that all have the same length."""
        out = np.zeros((len(chains), len(chains[0]), len(self.tags)))
        for c, chain in enumerate(chains):
            for t, names in enumerate(chain):
                known = [self.features[n] for n in names if n in self.features]
                out[c, t] = self.weights[known].sum(axis=0)
        return out

    def decode(self, chains: list[Chain]) -> list[list[str]]:
        """The likeliest tags of each chain, by Viterbi over batches of equal length."""
        by_length: dict[int, list[int]] = {}
        for i, chain in enumerate(chains):
            by_length.setdefault(len(chain), []).append(i)
        found: list[list[str]] = [[] for _ in chains]
        for length, members in by_length.items():
            scores = self.scores([chains[i] for i in members])
            best, back = scores[:, 0] + self.moves[-1], []
            for t in range(1, length):
                steps = best[:, :, None] + self.moves[:-1]
                back.append(steps.argmax(axis=1))
                best = steps.max(axis=1) + scores[:, t]
            path = [best.argmax(axis=1)]
            for pointers in reversed(back):
                path.append(pointers[np.arange(len(members)), path[-1]])
            for place, tags in zip(members, np.array(path[::-1]).T):
                found[place] = [self.tags[t] for t in tags]
        return found


def _allowed(before: str | None, tag: str) -> bool:
    """An inner tag only follows a tag of its own kind."""
    return not tag.startswith("I-") or (before is not None and before[2:] == tag[2:])


def train_tagger(chains: list[Chain], tags: list[list[str]], steps: int = 300, rate: float = 0.2,
                 decay: float = 1e-3) -> Tagger:
    """Fit a tagger to labelled chains by maximum likelihood with L2 decay.

    Gradients come from forward and backward passes over batches of equal
    length, updates from AdaGrad.
    """
    names = sorted({t for row in tags for t in row})
    number = {t: i for i, t in enumerate(names)}
    features = {f: i for i, f in enumerate(sorted({f for chain in chains for token in chain for f in token}))}
    barred = np.array([[0 if _allowed(b, t) else -1e9 for t in names] for b in [*names, None]])
    model = Tagger(names, features, np.zeros((len(features), len(names))), barred.copy())
    groups: dict[int, list[int]] = {}
    for i, chain in enumerate(chains):
        groups.setdefault(len(chain), []).append(i)
    batches = []
    for length, members in groups.items():
        inputs = np.zeros((len(members), length, len(features)))
        for m, i in enumerate(members):
            for t, token in enumerate(chains[i]):
                inputs[m, t, [features[f] for f in token]] = 1
        batches.append((inputs, np.eye(len(names))[[[number[t] for t in tags[i]] for i in members]]))
    free = np.zeros_like(barred)
    seen_weights, seen_moves = np.full_like(model.weights, 1e-6), np.full_like(free, 1e-6)
    for _ in range(steps):
        weights, moves = -decay * model.weights, -decay * free
        for inputs, truth in batches:
            scores, length = inputs @ model.weights, inputs.shape[1]
            forward, backward = [scores[:, 0] + model.moves[-1]], [np.zeros_like(scores[:, 0])]
            for t in range(1, length):
                forward.append(_log_sum(forward[-1][:, :, None] + model.moves[:-1], 1) + scores[:, t])
                backward.append(_log_sum((backward[-1] + scores[:, length - t])[:, None, :] + model.moves[:-1], 2))
            backward.reverse()
            total = _log_sum(forward[-1], 1)[:, None]
            likely = np.stack([np.exp(f + b - total) for f, b in zip(forward, backward)], axis=1)
            weights += np.einsum("mtf,mtk->fk", inputs, truth - likely)
            moves[-1] += (truth[:, 0] - likely[:, 0]).sum(axis=0)
            for t in range(1, length):
                pair = np.exp(forward[t - 1][:, :, None] + model.moves[:-1]
                              + (scores[:, t] + backward[t])[:, None, :] - total[:, :, None])
                moves[:-1] += np.einsum("mi,mj->ij", truth[:, t - 1], truth[:, t]) - pair.sum(axis=0)
        seen_weights += weights ** 2
        seen_moves += moves ** 2
        model.weights += rate * weights / np.sqrt(seen_weights)
        free += rate * moves / np.sqrt(seen_moves)
        model.moves = free + barred
    return model
