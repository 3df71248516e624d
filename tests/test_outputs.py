"""Outputs per investigator."""

import random
from collections import defaultdict

from grantloom.operators.outputs import _outputs_led_to


def test_outputs_of_several_grants_count_once(spark):
    rng = random.Random(3)
    grants = {(f"pi{rng.randrange(30)}", f"C{rng.randrange(12)}") for _ in range(60)}
    outputs = {(f"C{rng.randrange(14)}", rng.choice(["publication", "patent", "trial"]), str(rng.randrange(40))) for _ in range(300)}
    led_to = defaultdict(lambda: defaultdict(set))
    for pi, core in grants:
        for other, kind, key in outputs:
            if core == other:
                led_to[pi][kind].add(key)
    expected = {(pi, *(len(kinds[kind]) for kind in ("publication", "patent", "trial"))) for pi, kinds in led_to.items()}
    found = _outputs_led_to(spark.createDataFrame(list(grants), "pi_id string, core string"),
                            spark.createDataFrame(list(outputs), "core string, kind string, key string"))
    assert {tuple(r) for r in found.select("pi_id", "n_publications", "n_patents", "n_trials").collect()} == expected
