"""Train the character network on labelled findings and select its decision threshold."""

import math
import random
import re
import string
import uuid
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from tripstrata.llm.calibration import Calibration
from tripstrata.llm.char_network import (
    CONTEXT_CHARS,
    VALUE_CHARS,
    CharNetwork,
    Example,
    encode,
)

# Common alphabets for random keys: base62, standard and URL-safe base64, and base36.
_KEY_ALPHABETS = (
    string.ascii_letters + string.digits,
    string.ascii_letters + string.digits + "+/",
    string.ascii_letters + string.digits + "-_",
    string.ascii_lowercase + string.digits,
)
_COMMON_WORDS = """
    about account address application archive backup branch build cache change check client column connection content
    control create customer database description development document download error example export field file format
    from graph group handle history image index information input install language length library light list message
    method module network number object option output package parameter project public quality query report resource
    result search service setting source standard string system table template the through update user value version
    which with worker
""".split()
_SCORING_BATCH_SIZE = 256
_Z_95 = 1.645


@dataclass(frozen=True)
class SecretModel:
    """A calibrated secret classifier with the probability threshold for reporting a candidate."""

    network: CharNetwork
    calibration: Calibration
    threshold: float

    @classmethod
    def fit(
        cls,
        harmless: Sequence[Example],
        secrets: Sequence[Example],
        min_recall: float,
        num_augmentations: int = 0,
    ) -> "SecretModel":
        """Train on two thirds of the examples and calibrate on the rest.

        The threshold is lowered from 0.5 as needed to reach ``min_recall`` on the held-out secrets with
        95% confidence, or to detect all of them if there are too few for that bound. Each class gets
        ``num_augmentations`` additional augmented training examples.
        """
        held_out = [rows[: len(rows) // 3] for rows in (harmless, secrets)]
        train = [rows[len(rows) // 3 :] for rows in (harmless, secrets)]
        examples, labels = _augment_examples(*train, num_augmentations)
        network = CharNetwork.fit(encode(examples), labels, np.random.default_rng(0))
        examples, labels = _augment_examples(*held_out, num_augmentations // 2)
        calibration = Calibration.fit(_predict_log_odds(network, examples), labels)

        secret_probs = np.sort(calibration(_predict_log_odds(network, held_out[1])))
        expected_misses = len(secret_probs) * (1 - min_recall)
        allowed_misses = max(
            math.floor(
                expected_misses - _Z_95 * math.sqrt(expected_misses * min_recall)
            )
            - 1,
            0,
        )
        return cls(network, calibration, min(float(secret_probs[allowed_misses]), 0.5))

    def probabilities(self, examples: Sequence[Example]) -> np.ndarray:
        """Return the probability that each candidate is a secret, assuming the training sample's class balance."""
        return self.calibration(_predict_log_odds(self.network, examples))


def generate_synthetic_examples(count: int) -> tuple[list[Example], list[Example]]:
    """Generate ``count`` harmless examples and ``count`` random keys in the same contexts.

    Harmless values are identifiers, paths, numbers and UUIDs.
    """
    rng = random.Random(count)
    harmless, secrets = [], []
    for _ in range(count):
        before = " ".join(_generate_words(rng.randint(0, 4), rng)) + rng.choice(
            (" ", ": ", "=", "\n", ' "')
        )
        after = rng.choice((" ", ", ", ".\n", '" ')) + " ".join(
            _generate_words(rng.randint(0, 4), rng)
        )
        name = rng.choice(("", "_", "-", "/")).join(
            _generate_words(rng.randint(3, 6), rng)
        )
        number = str(rng.randrange(10**15, 10**20))
        unique_id = str(uuid.UUID(int=rng.getrandbits(128)))
        key = "".join(
            rng.choices(rng.choice(_KEY_ALPHABETS), k=rng.randint(16, VALUE_CHARS))
        )
        for examples, value in (
            (harmless, rng.choice((name, name, name, name, number, unique_id))),
            (secrets, key),
        ):
            examples.append(
                (before[-CONTEXT_CHARS:], value[:VALUE_CHARS], after[:CONTEXT_CHARS])
            )
    return harmless, secrets


def _generate_words(count: int, rng: random.Random) -> list[str]:
    """Generate a mix of common words and pronounceable pseudowords, all with the same casing."""
    apply_case = rng.choice((str.lower, str.lower, str.upper, str.capitalize))
    words = []
    for _ in range(count):
        syllables = [
            rng.choice("bcdfghjklmnprstvwyz") + rng.choice("aeiou")
            for _ in range(rng.randint(2, 4))
        ]
        words.append(
            apply_case(rng.choice((rng.choice(_COMMON_WORDS), "".join(syllables))))
        )
    return words


def _predict_log_odds(network: CharNetwork, examples: Sequence[Example]) -> np.ndarray:
    """Return log-odds as a column vector. Long values get the maximum score over their overlapping chunks."""
    example_indices, chunks = [], []
    for index, (before, value, after) in enumerate(examples):
        for start in (
            *range(0, len(value) - VALUE_CHARS, VALUE_CHARS // 2),
            max(len(value) - VALUE_CHARS, 0),
        ):
            example_indices.append(index)
            chunks.append((before, value[start : start + VALUE_CHARS], after))
    scores = np.full(len(examples), -np.inf)
    for batch_start in range(0, len(chunks), _SCORING_BATCH_SIZE):
        batch_slice = slice(batch_start, batch_start + _SCORING_BATCH_SIZE)
        np.maximum.at(
            scores,
            example_indices[batch_slice],
            network.log_odds(encode(chunks[batch_slice])),
        )
    return scores[:, None]


def _augment_examples(
    harmless: Sequence[Example], secrets: Sequence[Example], num_augmentations: int
) -> tuple[list[Example], np.ndarray]:
    """Return the original and augmented examples with their labels.

    Secrets are regenerated from other alphabets and harmless values are reformatted as identifiers or
    paths, each in a random example's context. This trains the network to detect randomness rather than
    overfit to one format.
    """
    rng = random.Random(num_augmentations)
    examples = [*harmless, *secrets]
    labels = [0] * len(harmless) + [1] * len(secrets)
    for label in (0, 1) * num_augmentations:
        before, _, after = rng.choice(rng.choice((harmless, secrets)))
        value = (
            _augment_secret(rng.choice(secrets)[1], rng)
            if label
            else _augment_harmless(harmless, rng)
        )
        examples.append((before, value[:VALUE_CHARS], after))
        labels.append(label)
    return examples, np.array(labels)


def _augment_secret(secret: str, rng: random.Random) -> str:
    return "".join(
        rng.choices(
            rng.choice((secret, *_KEY_ALPHABETS)),
            k=rng.randint(len(secret), VALUE_CHARS),
        )
    )


def _augment_harmless(harmless: Sequence[Example], rng: random.Random) -> str:
    joined = "".join(
        value for _, value, _ in rng.choices(harmless, k=rng.randint(1, 2))
    )
    words = re.findall(f".{{1,{rng.randint(4, 9)}}}", joined, re.DOTALL)
    if rng.random() < 0.5:
        words.insert(
            rng.randint(1, len(words)), str(rng.randrange(10 ** rng.randint(1, 4)))
        )
    apply_case = rng.choice((str.lower, str.upper, str.capitalize))
    return rng.choice(("", "_", "-", "/")).join(map(apply_case, words))
