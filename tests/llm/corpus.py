"""Small made-up documents with copies, near copies and shared passages."""

import random


def documents(seed: int = 1, n: int = 60, words: int = 40) -> list[tuple[int, str | None]]:
    r = random.Random(seed)

    def fresh(k):
        return [f"w{r.randrange(5000)}" for _ in range(k)]
    passage, rows = fresh(30), [None, "", "  \n", "two words", "Two  words", "é", "É", "a b c d e", "a b c d e f"]
    for _ in range(n):
        base = fresh(r.randrange(5, 3 * words))
        if r.random() < 0.3:
            at = r.randrange(len(base))
            base[at:at] = passage
        rows.append(" ".join(base))
        for _ in range(r.choice([0, 0, 1, 2, 9])):
            near = list(base)
            for _ in range(r.choice([0, 1, 1, 2, 5])):
                near[r.randrange(len(near))] = r.choice(["new", "NEW", f"n{r.randrange(99)}"])
            rows.append(r.choice([" ", "\n", "  "]).join(near))
    drift = fresh(60)
    for at in r.sample(range(60), 40):  # a chain in which only neighbours are alike
        drift[at] = f"d{at}"
        rows.append(" ".join(drift))
    rows += ["x y " * 900, "x y " * 901, "long " + " ".join(fresh(9000))]
    ids = r.sample(range(10 * len(rows)), len(rows))
    return list(zip(ids, rows))
