"""Learn a probabilistic automaton from example strings by state merging (ALERGIA; Carrasco and Oncina, 1994)."""

from collections import Counter
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from functools import cached_property
from math import log, sqrt

END_SYMBOL = ""

# Printable ASCII characters plus the end symbol. The probability mass for unseen symbols is spread over these.
ALPHABET_SIZE = 96


@dataclass(eq=False)
class _State:
    """A prefix tree node that counts each next symbol, including the end symbol, for the prefixes that reach it.

    The tree is expanded lazily, because a state for every character of long examples would exhaust memory.
    """

    examples: Sequence[str] = ()
    depth: int = 0

    @cached_property
    def counts(self) -> Counter[str]:
        return Counter(
            example[self.depth : self.depth + 1] for example in self.examples
        )

    @cached_property
    def children(self) -> dict[str, "_State"]:
        examples_by_symbol: dict[str, list[str]] = {}
        for example in self.examples:
            if len(example) > self.depth:
                examples_by_symbol.setdefault(example[self.depth], []).append(example)
        return {
            symbol: _State(group, self.depth + 1)
            for symbol, group in examples_by_symbol.items()
        }


@dataclass(frozen=True)
class Automaton:
    """A probabilistic automaton whose initial state is at index 0.

    For each state, `moves` maps a symbol to its log probability and next state, and `surprises` holds the log
    probability of an unseen symbol. Unseen symbols transition to the last state, a unigram backoff state.
    """

    moves: list[dict[str, tuple[float, int]]]
    surprises: list[float]

    def log_likelihood(self, text: str) -> float:
        state = 0
        total = 0.0
        backoff_state = len(self.moves) - 1
        for symbol in (*text, END_SYMBOL):
            log_prob, state = self.moves[state].get(symbol) or (
                self.surprises[state],
                backoff_state,
            )
            total += log_prob
        return total


def learn_automaton(
    examples: Iterable[str], significance: float = 0.05, min_support: int = 20
) -> Automaton:
    """Build a prefix tree from the examples, and merge each state into the first compatible retained state.

    States are processed most frequent first. Those reached by fewer than `min_support` examples are statistically
    indistinguishable, so they are pooled to avoid distorting well-supported states, such as those of a fixed prefix.
    """
    root = _State(list(examples))
    pooled_state = _State()
    retained = [root]
    hoeffding_factor = sqrt(log(2 / significance) / 2)
    while True:
        processed = {*retained, pooled_state}
        frontier = [
            (state, symbol)
            for state in retained
            for symbol, child in state.children.items()
            if child not in processed
        ]
        if not frontier:
            return _build_smoothed_automaton([*retained, pooled_state])
        parent, symbol = max(frontier, key=lambda edge: edge[0].counts[edge[1]])
        child = parent.children[symbol]
        if child.counts.total() < min_support:
            parent.children[symbol] = pooled_state
            _collapse_subtree(pooled_state, child)
        elif target := next(
            (
                state
                for state in retained
                if _are_compatible(state, child, hoeffding_factor, min_support)
            ),
            None,
        ):
            parent.children[symbol] = target
            _merge_subtree(target, child, pooled_state)
        else:
            retained.append(child)


def _are_compatible(
    target: _State, subtree: _State, hoeffding_factor: float, min_support: int
) -> bool:
    """Return whether symbol frequencies agree within the Hoeffding bound at these states and along all shared paths."""
    pairs = [(target, subtree)]
    while pairs:
        left, right = pairs.pop()
        n, m = left.counts.total(), right.counts.total()
        if min(n, m) < min_support:
            continue
        max_diff = max(
            abs(left.counts[symbol] / n - right.counts[symbol] / m)
            for symbol in left.counts | right.counts
        )
        if max_diff > hoeffding_factor * (1 / sqrt(n) + 1 / sqrt(m)):
            return False
        pairs += [
            (left.children[symbol], child)
            for symbol, child in right.children.items()
            if symbol in left.children
        ]
    return True


def _merge_subtree(target: _State, subtree: _State, pooled_state: _State) -> None:
    """Add a subtree's counts to the states reached by the same paths from `target`."""
    pairs = [(target, subtree)]
    while pairs:
        left, right = pairs.pop()
        if left is pooled_state:
            _collapse_subtree(pooled_state, right)
            continue
        left.counts.update(right.counts)
        for symbol, child in right.children.items():
            if left.children.setdefault(symbol, child) is not child:
                pairs.append((left.children[symbol], child))
        right.children.clear()


def _collapse_subtree(pooled_state: _State, subtree: _State) -> None:
    """Merge an entire subtree into a single state with self-loops."""
    stack = [subtree]
    while stack:
        state = stack.pop()
        pooled_state.counts.update(state.counts)
        pooled_state.children.update(dict.fromkeys(state.children, pooled_state))
        stack += state.children.values()
        state.children.clear()


def _build_smoothed_automaton(states: list[_State]) -> Automaton:
    """Convert counts to log probabilities, using Witten-Bell smoothing to reserve mass for unseen symbols."""
    backoff_state = _State()
    backoff_state.counts = sum((state.counts for state in states), Counter())
    state_to_index = {
        state: index for index, state in enumerate([*states, backoff_state])
    }
    transitions, unseen_log_probs = [], []
    for state in state_to_index:
        unseen_weight = max(len(state.counts), 1)
        total = state.counts.total() + unseen_weight
        transitions.append(
            {
                symbol: (
                    log(count / total),
                    state_to_index[state.children.get(symbol, backoff_state)],
                )
                for symbol, count in state.counts.items()
            }
        )
        unseen_log_probs.append(log(unseen_weight / total / ALPHABET_SIZE))
    return Automaton(transitions, unseen_log_probs)
