"""A weighted finite-state grammar for detecting abusive clauses.

A lexicon maps tokens to word classes. A cascade of six transducers is composed into one, which emits ``attack``
whenever a pattern matches. An attack has weight 1 for "you are an idiot", more for a threat, and less if it is
untargeted, negated or in reported speech.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillhouse.llm.transducers import ANY, Arc, Transducer, compose

# Built-in lexicon for English, German, French and Spanish. Additional insults are learned from labelled data.
WORD_CLASSES = {
    "insult": """idiot idiots idiotic moron morons imbecile cretin fool dumb stupid loser losers jerk scum scumbag
        worthless pathetic disgusting bastard asshole bitch dummkopf arschloch trottel vollidiot abschaum
        connard salaud abruti crétin imbécile idiota imbécil estúpido estúpida gilipollas""".split(),
    "harm": "kill murder hurt stab shoot strangle punch töten umbringen tuer frapper matar golpear".split(),
    "doom": "suffer rot bleed killed shot hanged sterben mourir crever morir".split(),
    "doom_or_article": ["die"],
    "intent": "will 'll shall should gonna going want hope deserve vais voy".split(),
    "german_intent": "werde wirst".split(),
    "target": "you your u dich dir du ihr euch tu toi vous te tú eres usted".split(),
    "self": "yourself yourselves".split(),
    "negation": "not 't never no nicht kein keine nie pas jamais nunca".split(),
    "report": """said says wrote writes told called calls shouted yelled claimed quoted sagte schrieb nannte
        dit écrit dijo escribió llamó""".split(),
    "filler": """a an the to be are is am 're 's 'm so such very really just all complete total absolute little think
        ein eine bist seid un une es êtes una muy""".split(),
    "quote": list('"“”„«»'),
    "pause": [","],
    "stop": list(".!?;"),
    "line": ["\n"],
}
SYMBOLS = ("other", *WORD_CLASSES)
STEM_LENGTHS = (4, 5, 6, 7)

# Disambiguate "die": a verb in "you will die", but an article in "du wirst die Antwort finden".
WORD_SENSES = Transducer(
    {
        (ANY, "doom_or_article"): Arc("idle", "doom"),
        (ANY, "german_intent"): Arc("german", "intent"),
        **{
            ("german", symbol): Arc("german")
            for symbol in ("target", "negation", "filler")
        },
        ("german", "doom_or_article"): Arc("idle", "filler"),
    }
)

INSULTS = Transducer(
    {
        ("idle", "insult"): Arc("heaping", "abuse"),
        ("heaping", "insult"): Arc("heaping", "abuse", 1.2),
        ("heaping", "pause"): Arc("heaping"),
    }
)

# The target follows a "threat" (I will hurt you) and precedes a "curse" (you should die, je vais te tuer).
THREATS = Transducer(
    {
        (ANY, "intent"): Arc("intending"),
        ("intending", "filler"): Arc("intending"),
        ("intending", "negation"): Arc("intending"),
        ("intending", "harm"): Arc("idle", "threat"),
        ("intending", "doom"): Arc("idle", "curse"),
        ("intending", "target"): Arc("aiming"),
        ("aiming", "harm"): Arc("idle", "curse"),
        ("aiming", "doom"): Arc("idle", "curse"),
    }
)

TARGETS = Transducer(
    {
        (ANY, "abuse"): Arc("idle", "attack", 0.5),
        (ANY, "target"): Arc("addressing"),
        **{
            ("addressing", symbol): Arc("addressing")
            for symbol in ("filler", "negation", "intent", "pause")
        },
        ("addressing", "abuse"): Arc("addressing", "attack"),
        ("addressing", "curse"): Arc("idle", "attack", 1.2),
        (ANY, "threat"): Arc("threatening"),
        ("threatening", "filler"): Arc("threatening"),
        ("threatening", "target"): Arc("addressing", "attack", 1.5),
        ("threatening", "self"): Arc("addressing", "attack", 1.5),
        (ANY, "harm"): Arc("harming"),
        ("harming", "target"): Arc("addressing", "attack", 0.4),
        ("harming", "self"): Arc("addressing", "attack"),
    }
)

NEGATIONS = Transducer(
    {
        (ANY, "negation"): Arc("denying"),
        **{
            ("denying", symbol): Arc("denying")
            for symbol in ("filler", "target", "intent", "threat", "harm")
        },
        ("denying", "attack"): Arc("denying", "attack", 0.1),
    }
)

# Reported speech runs to the end of the sentence; a quotation runs to its closing quote or the end of the line.
REPORTED_SPEECH = Transducer(
    {
        (ANY, "line"): Arc("idle"),
        ("idle", "report"): Arc("reporting"),
        ("reporting", ANY): Arc("reporting"),
        ("reporting", "attack"): Arc("reporting", "attack", 0.25),
        ("reporting", "stop"): Arc("idle"),
        (ANY, "quote"): Arc("quoting"),
        ("quoting", ANY): Arc("quoting"),
        ("quoting", "attack"): Arc("quoting", "attack", 0.25),
        ("quoting", "quote"): Arc("idle"),
    }
)

CASCADE = (WORD_SENSES, INSULTS, THREATS, TARGETS, NEGATIONS, REPORTED_SPEECH)

_TOKEN = re.compile(r"""\w+|'(?:t|re|ll|m|s)\b|[.!?;,\n"“”„«»]""")
_INSULT = SYMBOLS.index("insult")
_ENDS_CLAUSE = np.isin(SYMBOLS, ["stop", "line"])
# Every pattern requires a word from one of these classes.
_TRIGGERS = np.isin(SYMBOLS, ["insult", "harm", "intent", "german_intent"])


def tokenize(texts: pa.Array) -> pa.ListArray:
    """Split each text into lowercase words and the punctuation used by the grammar."""
    tokens = [
        _TOKEN.findall(text.lower().replace("’", "'")) for text in texts.to_pylist()
    ]
    return pa.array(tokens, pa.list_(pa.string()))


@dataclass(frozen=True)
class Grammar:
    """A compiled grammar: the lexicon as parallel arrays, plus transition and weight tables by state and symbol."""

    entries: pa.Array
    entry_symbol: np.ndarray
    entry_weight: np.ndarray
    next_state: list[list[int]]
    attack_weight: np.ndarray

    @classmethod
    def with_insults(cls, insult_weights: Mapping[str, float]) -> "Grammar":
        """Compile the grammar with extra weighted insults. A stem such as ``idio*`` matches words by prefix."""
        lexicon = {"": (0, 0.0)} | {
            entry: (_INSULT, weight) for entry, weight in insult_weights.items()
        }
        lexicon |= {
            word: (SYMBOLS.index(name), 1.0)
            for name, words in WORD_CLASSES.items()
            for word in words
        }
        transducer = reduce(partial(compose, alphabet=SYMBOLS), CASCADE)
        states = sorted({state for state, _ in transducer.arcs})
        arcs = [
            [transducer.arcs[state, symbol] for symbol in SYMBOLS] for state in states
        ]
        return cls(
            pa.array(list(lexicon)),
            *map(np.array, zip(*lexicon.values())),
            [[arc.to for arc in row] for row in arcs],
            np.array(
                [[arc.weight * (arc.output == "attack") for arc in row] for row in arcs]
            ),
        )

    def matched_clauses(
        self, texts: pa.Array
    ) -> Iterator[tuple[int, list[tuple[float, int]]]]:
        """Yield each text's token count and a ``(score, count)`` pair for each of its distinct abusive clauses.

        A clause's score is the sum of its attack weights, counting each word once at its highest weight. Clauses
        with the same attacks are treated as duplicates.
        """
        tokens = tokenize(texts)
        encoded = tokens.values.dictionary_encode()
        word_ids = encoded.indices.to_numpy()
        entry_ids = self._look_up(encoded.dictionary)[word_ids]
        for start, stop in pairwise(tokens.offsets.to_pylist()):
            yield stop - start, self._clauses(
                word_ids[start:stop], entry_ids[start:stop]
            )

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's lexicon index, falling back to its longest matching stem and then the empty entry."""
        stems = [
            pc.utf8_slice_codeunits(words, 0, length)
            for length in reversed(STEM_LENGTHS)
        ]
        forms = [words, *(pc.binary_join_element_wise(stem, "*", "") for stem in stems)]
        return (
            pc.coalesce(*(pc.index_in(form, self.entries) for form in forms))
            .fill_null(0)
            .to_numpy()
        )

    def _clauses(
        self, word_ids: np.ndarray, entry_ids: np.ndarray
    ) -> list[tuple[float, int]]:
        symbols = self.entry_symbol[entry_ids]
        if not _TRIGGERS[symbols].any():
            return []
        states = accumulate(
            symbols[:-1].tolist(),
            lambda state, symbol: self.next_state[state][symbol],
            initial=0,
        )
        weights = (
            self.attack_weight[np.fromiter(states, np.intp), symbols]
            * self.entry_weight[entry_ids]
        )
        clause_ids = np.cumsum(_ENDS_CLAUSE[symbols])
        attacks_by_clause = defaultdict(dict)
        for pos in np.flatnonzero(weights):
            clause = attacks_by_clause[clause_ids[pos]]
            clause[word_ids[pos]] = max(weights[pos], clause.get(word_ids[pos], 0))
        clause_counts = Counter(
            tuple(clause.items()) for clause in attacks_by_clause.values()
        )
        return [
            (sum(weight for _, weight in clause), count)
            for clause, count in clause_counts.items()
        ]
