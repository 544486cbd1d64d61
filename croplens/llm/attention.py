"""A small causal self-attention model over subword numbers, in NumPy.

The model starts from how often each subword follows another in the whole corpus.  Attention
over the subwords before a place sums them up as a vector, which shifts these odds: towards the
language, the subject and the words of the text at hand.  Subwords stand in groups; the model
first gives odds to groups, then to the members of one, so a place costs two short sums instead
of one over all subwords.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

#: Subwords with odds of their own, in groups of equal size.
GROUPS, MEMBERS = 32, 64
SUBWORDS = GROUPS * MEMBERS
WIDTH = 16
#: Each window scores this many places and sees as many before them.
SCORED = 16
#: Windows whose attention is computed together; so many fit into a processor's cache.
PART = 128


class Prior(NamedTuple):
    """Log odds of the next group (previous subword x group), and of the next member of a
    group (group x previous subword x member)."""

    group: np.ndarray
    member: np.ndarray


class Weights(NamedTuple):
    """Vectors of the subwords seen (``asks``, ``offers`` and ``tells`` are the attention's
    queries, keys and values), of the groups and of the members to come."""

    asks: np.ndarray
    offers: np.ndarray
    tells: np.ndarray
    group: np.ndarray
    member: np.ndarray


def bigram_prior(pairs: np.ndarray) -> Prior:
    """From how often subword ``i`` is followed by ``j``.  Rare followers take their share
    from the overall frequencies, the more the more different followers a subword has."""
    total = pairs.sum(0) + 0.5
    kinds = np.count_nonzero(pairs, 1)[:, None] + 1.0
    odds = ((pairs + kinds * (total / total.sum())) / (pairs.sum(1, keepdims=True) + kinds)).reshape(SUBWORDS, GROUPS, MEMBERS)
    group = odds.sum(2)
    return Prior(np.log(group).astype(np.float32), np.log(odds / group[..., None]).astype(np.float32).transpose(1, 0, 2).copy())


def first_weights(pairs: np.ndarray) -> Weights:
    """Vectors under which subwords that often stand together favour each other a little."""
    rng = np.random.default_rng(1)
    share = (pairs + pairs.T) / 2 + 1e-3
    usual = np.outer(share.sum(1), share.sum(0)) / share.sum()
    liking = np.log((share + 5) / (usual + 5))
    axes = rng.normal(size=(SUBWORDS, WIDTH))
    for _ in range(6):
        axes = np.linalg.qr(liking @ axes)[0]
    to_come = liking @ axes
    size = np.sqrt(np.linalg.norm(to_come, axis=0)) + 1e-9
    to_come = (to_come / size - (to_come / size).mean(0)).reshape(GROUPS, MEMBERS, WIDTH)
    weight = pairs.sum(0).reshape(GROUPS, MEMBERS) + 1e-3
    group = np.einsum("gm,gmd->gd", weight / weight.sum(1, keepdims=True), to_come)
    return Weights(*[w.astype(np.float32) for w in (*rng.normal(0, 0.1, (2, SUBWORDS, WIDTH)), 0.1 * axes * size, group, to_come)])


def windows(texts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cuts subword numbers of texts that follow each other into windows.

    A row has 2 * SCORED + 1 places; its last SCORED are scored, each from those before it.
    A place before a text or after it is -1, but the first before a text is 0, the number that
    also ends texts.  Every place of a text is scored in one row.  Also returns the text of
    each row."""
    count = -(-lengths // SCORED)
    text = np.repeat(np.arange(len(lengths)), count)
    # With room before and after each text, a row is one piece of them all.
    sizes = (count + 1) * SCORED + 1
    starts = np.cumsum(sizes) - sizes
    spaced = np.full(sizes.sum() + 2 * SCORED + 1, -1, texts.dtype)
    spaced[starts + SCORED] = 0
    spaced[np.arange(len(texts)) + np.repeat(starts + SCORED + 1 - np.cumsum(lengths) + lengths, lengths)] = texts
    first = starts[text] + (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * SCORED
    return np.lib.stride_tricks.sliding_window_view(spaced, 2 * SCORED + 1)[first], text


#: Keeps a place from seeing later ones (place seen x place).
_LATER = np.where(np.arange(2 * SCORED)[:, None] > np.arange(SCORED, 2 * SCORED), -1e9, 0).astype(np.float32)
_ONES = np.ones(max(GROUPS, MEMBERS, 2 * SCORED), np.float32)


def _exp(x: np.ndarray, bounded: bool) -> np.ndarray:
    """exp(x), in place; cut at exp(80) unless ``bounded``."""
    return np.exp(x if bounded else np.minimum(x, 80, out=x), out=x)


def _add_rows(places: np.ndarray, *sums: tuple[np.ndarray, np.ndarray]) -> None:
    """For each pair of a total and a change, adds every row of the change to the total's row
    at its place."""
    # Two neighbours are added at once, as a complex number.
    at = (places.reshape(-1, 1) * (WIDTH // 2) + np.arange(WIDTH // 2)).ravel()
    for total, change in sums:
        np.add.at(total.reshape(-1).view(np.complex64), at, change.reshape(-1).view(np.complex64))


def run(rows: np.ndarray, prior: Prior, weights: Weights, learn: bool = False) -> tuple[np.ndarray, Weights | None]:
    """Natural log odds of the scored places of each window, 0 where there is none, and with
    ``learn`` the gradient of their sum."""
    # The longest vectors bound every product, which saves looking at each.
    longest = [np.sqrt((w * w).sum(-1).max()) for w in weights]
    small = longest[0] * longest[1] < 80, longest[2] * max(longest[3:]) < 80
    seen, to_come = np.maximum(rows[:, :-1], 0).astype(np.int64), rows[:, SCORED + 1:]
    at_start = rows[:, SCORED - 1] < 0
    state, parts = np.empty((len(rows), SCORED, WIDTH), np.float32), []
    for at in range(0, len(rows), PART):
        part = slice(at, at + PART)
        ask, offer, tell = weights.asks.take(seen[part, SCORED:], 0), weights.offers.take(seen[part], 0), weights.tells.take(seen[part], 0)
        match = offer @ ask.transpose(0, 2, 1).copy()
        match += _LATER
        match[at_start[part], :SCORED] = -1e9
        total = (_ONES[None, :2 * SCORED] @ _exp(match, small[0])).transpose(0, 2, 1)
        state[part] = match.transpose(0, 2, 1) @ tell / total
        if learn:
            parts.append((part, ask, offer, tell, match, total))

    # Places in the order of their groups, so that each group's members are one product.
    chosen = to_come.ravel().astype(np.int16)  # short numbers are sorted faster
    real = np.argsort(chosen // MEMBERS, kind="stable")[np.count_nonzero(chosen < 0):]
    h, x, chosen = state.reshape(-1, WIDTH).take(real, 0), seen[:, SCORED:].ravel()[real], chosen[real].astype(np.int64)
    group, member = np.divmod(chosen, MEMBERS)
    stops = np.searchsorted(group, np.arange(GROUPS + 1))
    odds, dh = np.zeros(len(x), np.float32), np.zeros_like(h)
    d_group, d_member = np.zeros_like(weights.group), np.zeros_like(weights.member)
    for g in np.flatnonzero(np.diff(stops)):
        part = slice(*stops[g:g + 2])
        for vectors, usual, right, change in ((weights.group, prior.group, group, d_group), (weights.member[g], prior.member[g], member, d_member[g])):
            share = h[part] @ vectors.T
            share += usual.take(x[part], 0)
            odds[part] += share.ravel().take(np.arange(len(share)) * len(vectors) + right[part])
            total = _exp(share, small[1]) @ _ONES[:len(vectors)]
            odds[part] -= np.log(total)
            if learn:
                dh[part] -= share @ vectors / total[:, None]
                change -= share.T @ (h[part] / total[:, None])
    out = np.zeros(to_come.shape, np.float32)
    out.ravel()[real] = odds
    if not learn:
        return out, None
    dh += weights.group.take(group, 0)
    dh += weights.member.reshape(-1, WIDTH).take(chosen, 0)
    came = np.zeros_like(weights.member)
    _add_rows(chosen, (came, h))
    d_group += came.sum(1)
    d_member += came
    d_state = np.zeros_like(state)
    d_state.reshape(-1, WIDTH)[real] = dh
    d_asks, d_offers, d_tells = (np.zeros_like(w) for w in weights[:3])
    for part, ask, offer, tell, match, total in parts:
        slope = d_state[part] / total
        d_match = tell @ slope.transpose(0, 2, 1).copy()
        d_match -= ((slope * state[part]).reshape(-1, WIDTH) @ _ONES[:WIDTH]).reshape(-1, 1, SCORED)
        d_match *= match
        _add_rows(seen[part, SCORED:], (d_asks, d_match.transpose(0, 2, 1) @ offer))
        _add_rows(seen[part], (d_offers, d_match @ ask), (d_tells, match @ slope))
    return out, Weights(d_asks, d_offers, d_tells, d_group, d_member)


def train(rows: np.ndarray, prior: Prior, weights: Weights, speed: float = 0.2, batch: int = 1024) -> Weights:
    """Climbs the gradient over all windows once, with steps that shrink where much was learned."""
    weights = Weights(*[w.copy() for w in weights])
    learned = Weights(*[np.full_like(w, 1e-2) for w in weights])
    for at in range(0, len(rows), batch):
        for weight, past, change in zip(weights, learned, run(rows[at:at + batch], prior, weights, learn=True)[1], strict=True):
            past += change * change
            weight += speed * change / np.sqrt(past)
    return weights
