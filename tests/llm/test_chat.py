import random

from tidewater.llm.chat import best_paths, format_paths, parse, read_back, unescape

MESSAGES = "conv_id long, message_id long, parent_id long, role string, text string, score double"


def test_best_branch_of_random_trees(spark):
    chance = random.Random(4)
    rows, best = [], {}
    for conv in [None, *range(25)]:
        size, parent, score = chance.randrange(1, 40), {1: None}, {}
        for k in range(1, size + 1):
            parent[k] = chance.choice([None, *range(max(1, k - 3), k)]) if k > 1 else None
            score[k] = float(chance.randrange(-3, 4))
            rows.append((conv, k, parent[k], "user", f"t{k}", score[k]))
        paths = []
        for leaf in set(parent) - set(parent.values()):
            path = [leaf]
            while parent[path[-1]]:
                path.append(parent[path[-1]])
            paths.append((-sum(score[k] for k in path), leaf, path[::-1]))
        best[conv] = [f"t{k}" for k in min(paths)[2]]
    found = {}
    for r in sorted(best_paths(spark, spark.createDataFrame(rows, MESSAGES)).collect(), key=lambda r: r.position):
        found.setdefault(r.conv_id, []).append(r.text)
    assert found == best


def test_two_branches_missing_parents_circles_and_repeated_messages(spark):
    rows = [(1, 1, None, "user", "q", 0.0), (1, 2, 1, "assistant", "a", 1.0), (1, 3, 1, "assistant", "b", None),
            (1, 3, 1, "assistant", "b", None), (2, 5, 99, "user", "alone", 0.0), (3, 1, 2, "user", "x", 0.0),
            (3, 2, 1, "user", "y", 0.0), (3, None, None, "user", "z", 0.0)]
    paths = best_paths(spark, spark.createDataFrame(rows, MESSAGES), branches=2)
    assert sorted((r.conv_id, r.branch, r.position, r.text) for r in paths.collect()) == [
        (1, 1, 1, "q"), (1, 1, 2, "a"), (1, 2, 1, "q"), (1, 2, 2, "b"), (2, 1, 1, "alone")]
    assert best_paths(spark, spark.createDataFrame([], MESSAGES)).count() == 0


def test_formatting_can_be_undone_whatever_the_texts_say(spark):
    chance = random.Random(9)
    # made up: texts full of control strings
    parts = ["<", "|", "start", "|>", "end", "\n", "\\", "</s>", "[INST]", "[/INST]", "<<SYS>>", "é", "<|end|>\n"]
    texts = ["".join(chance.choice(parts) for _ in range(chance.randrange(12))) for _ in range(400)]
    paths = [(k // 8, 1, k % 8, "assistant" if k % 2 else "user", text) for k, text in enumerate(texts)]
    paths += [(99, 1, 1, None, None)]
    made = format_paths(spark.createDataFrame(paths, "conv_id long, branch int, position int, role string, text string"))
    for row in made.collect():
        said = [(r or "", t or "") for c, _, _, r, t in paths if c == row.conv_id]
        assert parse(row.formatted) == said
        learnt = [unescape(row.formatted[s.start:s.start + s.n_chars]) for s in row.loss]
        assert learnt == [t for r, t in said if r == "assistant"]
    assert read_back(spark, made).where("conv_id = 99").first().n_turns == 1
