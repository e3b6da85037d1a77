"""Language identification: the family first, then the language within it.

Linear support vector machines over byte n-grams decide both steps.  One
machine per family (against the rest) picks the family; within it one machine
for each pair of languages votes.  Languages without a known family form one
of their own.

The machines always name a language that they learned.  Whether a text is in
one of these at all shows in how likely its n-grams are in them.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from telesales.llm import grams

# Language families by ISO 639-1 code.
FAMILIES = {
    "germanic": "af da de en is lb nl no nb nn sv",
    "romance": "ca es fr gl it oc pt ro",
    "slavic": "be bg bs cs hr mk pl ru sk sl sr uk",
}
FAMILY_OF = {code: family for family, codes in FAMILIES.items() for code in codes.split()}

# Training texts per language: the models are fitted on the driver.
SAMPLE_PER_LANGUAGE = 400
UNDETERMINED = "und"

# Least mean log likelihood of the n-grams of a text in a known language.  Of
# 4,888 held-out texts none lies lower; texts in other languages do.
KNOWN = -7.3
UNSEEN = 2e-6  # likelihood of an n-gram that no training text holds


class Machine(NamedTuple):
    weights: np.ndarray  # one per feature slot
    bias: float
    steepness: float  # of the logistic curve that turns a margin into a share


class LanguageModel(NamedTuple):
    languages: dict[str, list[str]]  # by family
    family_machines: dict[str, Machine]
    pair_machines: dict[tuple[str, str], Machine]
    profiles: np.ndarray  # log likelihood of each feature slot, a column per language
    least_known: float  # mean log likelihood under which a text is in none of the languages


def fit_machine(x: np.ndarray, positive: np.ndarray, rounds: int = 150, penalty: float = 1e-4) -> Machine:
    """Linear support vector machine (squared hinge loss) by accelerated gradient steps; classes weigh the same."""
    y = np.where(positive, 1.0, -1.0)
    importance = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1))
    centre, scale = x.mean(0, dtype=np.float64), x.std(0, dtype=np.float64).max() or 1.0
    z = np.hstack([(x - centre) / scale, np.ones((len(x), 1))]).astype(np.float32)
    y, importance = y.astype(np.float32), importance.astype(np.float32)
    probe = np.ones(z.shape[1], np.float32)
    for _ in range(20):  # power steps towards the largest curvature
        probe = z.T @ (importance * (z @ (probe / np.linalg.norm(probe))))
    step = 1 / (2.2 * float(np.linalg.norm(probe)) + penalty)
    w = ahead = np.zeros(z.shape[1], np.float32)
    for i in range(rounds):
        slack = np.maximum(0, 1 - y * (z @ ahead))
        new = ahead - step * (penalty * ahead - 2 * z.T @ (importance * y * slack))
        ahead, w = new + i / (i + 3) * (new - w), new
    return Machine(w[:-1] / scale, float(w[-1] - w[:-1] @ centre / scale), 4.0)


def _profiles(x: np.ndarray, lang: np.ndarray) -> np.ndarray:
    means = [x[lang == code].mean(0, dtype=np.float64) for code in sorted(set(lang.tolist()))]
    return np.log(np.array(means).reshape(-1, grams.SLOTS).T + UNSEEN)


def _least_known(x: np.ndarray, lang: np.ndarray) -> float:
    """KNOWN, or less if few training texts make even texts in their own languages look unlikely."""
    first = np.random.default_rng(5).random(len(x)) < 0.5
    if first.all() or not first.any():
        return -np.inf
    likely = (x[~first] @ _profiles(x[first], lang[first])).max(1)
    return min(KNOWN, float(np.quantile(likely, 0.05)) - 1)


def fit(documents: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> LanguageModel:
    """Learn from ``documents`` (doc_id, text, lang); rows without a language are left out."""
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    x, lang = grams.collect_features(grams.labelled_sample(known, "lang", per_language), grams.WORDS_ONLY, "lang")
    family = np.array([FAMILY_OF.get(code, code) for code in lang])
    languages = {f: sorted(set(lang[family == f].tolist())) for f in sorted(set(family.tolist()))}
    families = {f: fit_machine(x, family == f) for f in languages} if len(languages) > 1 else {}
    pairs = {}
    for own in languages.values():
        for a, b in combinations(own, 2):
            rows = (lang == a) | (lang == b)
            pairs[a, b] = fit_machine(x[rows], lang[rows] == a)
    return LanguageModel(languages, families, pairs, _profiles(x, lang), _least_known(x, lang))


def predict(documents: DataFrame, model: LanguageModel, only_known: bool = False, keep_text: bool = False) -> DataFrame:
    """``documents`` with ``text`` replaced by ``lang_pred`` and ``score`` (0 to 1).

    Texts that are null, empty or hold no letter are ``und`` with score 0, as
    is everything if no language was learned.  With ``only_known`` so are texts
    that are in none of the learned languages.  With ``keep_text`` the text stays
    as a column, so that filters need not send it to Python twice.
    """
    kept = [c for c in documents.columns if c != "text"] + (["text"] if keep_text else [])
    machines = [*model.family_machines.values(), *model.pair_machines.values()]
    columns = np.array([m.weights for m in machines]).T if machines else np.zeros((grams.SLOTS, 1))
    if only_known:
        columns = np.hstack([columns, model.profiles]) if machines else model.profiles
    has_letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))
    scored = grams.scores(documents.withColumn("_letters", has_letter), columns, grams.WORDS_ONLY, keep_text)

    def share(i: int) -> F.Column:
        """How surely machine ``i`` says yes, 0 to 1."""
        return 1 / (1 + F.exp(-machines[i].steepness * (F.col("_scores")[i] + machines[i].bias)))

    families = list(model.languages)
    family_shares = [share(i) for i in range(len(model.family_machines))] or [F.lit(1.0)]
    place = {pair: len(model.family_machines) + i for i, pair in enumerate(model.pair_machines)}
    within = []
    for family, share_of_family in zip(families, family_shares):
        own = model.languages[family]
        votes = []
        for language in own:
            duels = [share(place[p]) if p[0] == language else 1 - share(place[p]) for p in place if language in p]
            mean = sum(duels[1:], duels[0]) / len(duels) if duels else F.lit(1.0)
            wins = sum(((d >= 0.5).cast("int") for d in duels), F.lit(0))
            votes.append(F.struct(wins.alias("wins"), mean.alias("mean"), F.lit(language).alias("lang")))
        best = F.array_max(F.array(*votes))
        within.append(F.struct(share_of_family.alias("family"), best["mean"].alias("mean"), best["lang"].alias("lang")))
    if not within:
        return scored.select(*kept, F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if only_known:
        likely = F.array_max(F.slice("_scores", len(machines) + 1, model.profiles.shape[1]))
        scored = scored.withColumn("_letters", F.col("_letters") & (likely >= model.least_known))
    best = scored.withColumn("_best", F.array_max(F.array(*within)))
    return best.select(
        *kept,
        F.when(F.col("_letters"), F.col("_best.lang")).otherwise(UNDETERMINED).alias("lang_pred"),
        F.when(F.col("_letters"), F.col("_best.family") * F.col("_best.mean")).otherwise(0.0).alias("score"),
    )
