"""Repair of conversations into well-formed turns, at the least cost.

A repaired conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns may be kept, deleted, given another role,
or inserted without text. Every way to do so is a path through a graph of
(turn, role that came last); the cheapest path wins.

A path's weight is one integer. Its high digits hold the cost. Its low digits,
of fixed width, spell the edits in order, and zeros fill the end. So the plain
minimum of integers picks the cheapest repair and, among equally cheap ones, the
one whose edits come first in the alphabet.

Long conversations are cut into runs of turns. Each run gives the least weights
between all its possible first and last states, and the runs' tables are
joined pairwise.
"""

from __future__ import annotations

from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopdeck.llm.frames import numbered, stored

SPACES = " \t\n\x0b\x0c\r"
RUN = 1024

DELETE_COST, ROLE_COST, INSERT_COST, TRUNCATED_COST = 4, 3, 3, 3
LETTERS = "DIKR"  # Delete, Insert, Keep, Rerole, in the order of the digits 1 to 4
BITS = 3

# States: nothing kept yet, or the initial of the role that came last.
STATES = ("", "s", "u", "a")
NEXT = (2, 2, 3, 2)  # the state after the user or assistant turn that may follow
ENDS = (0, 3)
KEPT = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (2, "a"): 3, (3, "u"): 2}

Weight = int | None


def _least(*weights: Weight) -> Weight:
    return min((w for w in weights if w is not None), default=None)


def _before(letter: str, cost: int, weight: Weight, size: int) -> Weight:
    """The weight of a path with one more edit in front; `size` bits hold the letters."""
    if weight is None:
        return None
    letters = (weight & ((1 << size) - 1)) >> BITS | (LETTERS.index(letter) + 1) << (size - BITS)
    return ((weight >> size) + cost) << size | letters


def _with_inserts(weights: list[Weight], size: int) -> list[Weight]:
    """Least weights when turns may be inserted in front; a third one in a row never pays."""
    found = weights
    for _ in range(2):
        found = [_least(w, _before("I", INSERT_COST, found[NEXT[q]], size)) for q, w in enumerate(weights)]
    return found


@lru_cache(maxsize=1 << 14)
def run_weights(codes: str) -> tuple[tuple[Weight, ...], ...]:
    """Least weight from each state before a run of turns to each state after it.
    `codes` has two characters a turn: its role's initial and its fault."""
    size = room(codes)
    columns = []
    for end in range(len(STATES)):
        weights: list[Weight] = [0 if q == end else None for q in range(len(STATES))]
        for at in range(len(codes) - 2, -1, -2):
            role, fault = codes[at:at + 2]
            extra = TRUNCATED_COST if fault == "t" else 0
            taken = []
            for q in range(len(STATES)):
                choices = [_before("D", DELETE_COST, weights[q], size)]
                if fault != "x":
                    choices.append(_before("R", ROLE_COST + extra, weights[NEXT[q]], size))
                    if (q, role) in KEPT:
                        choices.append(_before("K", extra, weights[KEPT[q, role]], size))
                taken.append(_least(*choices))
            weights = _with_inserts(taken, size)
        columns.append(weights)
    return tuple(zip(*columns))


def room(codes: str) -> int:
    """Bits for the letters of a run: a turn and two inserted ones before it."""
    return 3 * BITS * (len(codes) // 2)


def _then(first: Weight, size: int, second: Weight, second_size: int) -> Weight:
    """The weight of one path after another."""
    if first is None or second is None:
        return None
    letters, more = first & ((1 << size) - 1), second & ((1 << second_size) - 1)
    padding = (letters & -letters).bit_length() - 1 if letters else size
    used = size - padding // BITS * BITS
    return ((first >> size) + (second >> second_size)) << (size + second_size) | letters << second_size | (more << size) >> used


def joined(runs: list[tuple[tuple, int]]) -> tuple[tuple, int]:
    """The table of weights of consecutive runs, joined pairwise."""
    while len(runs) > 1:
        pairs = [(runs[k], runs[k + 1]) for k in range(0, len(runs) - 1, 2)]
        merged = [(tuple(tuple(_least(*[_then(a[q][m], n, b[m][r], k) for m in range(len(STATES))])
                               for r in range(len(STATES))) for q in range(len(STATES))), n + k)
                  for (a, n), (b, k) in pairs]
        runs = merged + runs[2 * len(pairs):]
    return runs[0]


def cheapest(runs: list[tuple[tuple, int]]) -> tuple[int, str]:
    """Cost and edits of the cheapest repair of a whole conversation."""
    table, size = joined(runs)
    tail = 2 * BITS
    ends = _with_inserts([0 if q in ENDS else None for q in range(len(STATES))], tail)
    weight = _least(*[_then(table[0][q], size, ends[q], tail) for q in range(len(STATES))])
    size += tail
    digits = format(weight & ((1 << size) - 1), "o").zfill(size // BITS).rstrip("0")
    return weight >> size, digits.translate(str.maketrans("1234", LETTERS))


def steps(codes: list[str], audit: str) -> list[str]:
    """Per run, what becomes of each turn: the edits up to and including its own, each
    followed by the initial of the role that it leaves, turns parted by commas."""
    found, state, at = [], 0, 0
    for number, run in enumerate(codes):
        turns = []
        for k in range(0, len(run), 2):
            edits, own = [], False
            while not own or (at < len(audit) and number == len(codes) - 1 and k == len(run) - 2):
                letter, at = audit[at], at + 1
                own = own or letter != "I"
                if letter != "D":
                    state = KEPT[state, run[k]] if letter == "K" else NEXT[state]
                edits.append(letter + (STATES[state] if letter != "D" else "-"))
            turns.append("".join(edits))
        found.append(",".join(turns))
    return found


def _run_tables(codes: pa.Array) -> pa.Array:
    def packed(run):
        return [None if w is None else w.to_bytes((w.bit_length() + 7) // 8, "big") for row in run_weights(run) for w in row]

    return pa.array([packed(run) for run in codes.to_pylist()], pa.list_(pa.binary()))


PLAN = pa.struct([("cost", pa.int64()), ("audit", pa.string()), ("steps", pa.list_(pa.string()))])


def _plans(runs: pa.Array) -> pa.Array:
    found = []
    for parts in runs.to_pylist():
        tables = []
        for part in parts:
            cells = [None if w is None else int.from_bytes(w, "big") for w in part["weights"]]
            tables.append((tuple(tuple(cells[k:k + len(STATES)]) for k in range(0, len(cells), len(STATES))), room(part["codes"])))
        cost, audit = cheapest(tables)
        found.append({"cost": cost, "audit": audit, "steps": steps([p["codes"] for p in parts], audit)})
    return pa.array(found, PLAN)


def repaired(turns: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Repair every conversation of `turns` (conv_id, turn, role, text).

    Returns two tables. The first has a row per conversation: conv_id, `turns`, how many
    have which fault (`blank`, `duplicate`, `truncated`), `illegal` neighbours, the
    `gaps` in turn numbers, the repair's `cost`, and its edits as letters (`audit`).
    The second has the repaired turns: conv_id, `position` (rising within a
    conversation), `edit`, role and text.

    Turns go by number, those without one first, equal numbers by role and text. Null
    roles and texts count as one space, so such a text is blank. Rows without
    conv_id form one conversation. Other columns are ignored; an empty table gives
    two empty ones. What meets in one task for a conversation is some bytes a turn,
    never its texts.
    """
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    rows = numbered(rows, ["conv_id", "turn", "role", "text"], "turns")
    said = F.rtrim("text", F.lit(SPACES))
    first = (rows.groupBy("conv_id", "role", F.sha2("text", 256)).agg(F.min("row").alias("row"))
             .select("row", F.lit(True).alias("first")))
    fault = (F.when(said == "", "blank").when(F.col("first").isNull(), "duplicate")
             .when(~F.right(said, F.lit(1)).isin(".", "!", "?"), "truncated"))
    initial = F.left("role", F.lit(1))
    checked = stored(rows.select("conv_id", "turn", "row", initial.alias("initial"), "role", "text").join(first, "row", "left")
                     .withColumn("fault", fault).drop("first"), "checked-turns")

    mark = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", "t").otherwise(".")
    code = F.concat(F.when(F.col("initial").isin("s", "u", "a"), F.col("initial")).otherwise("-"), mark)
    count = lambda name: F.count_if(F.col("fault") == name).alias(name)
    runs = (checked.groupBy("conv_id", F.expr(f"row div {RUN}").alias("run"))
            .agg(F.array_sort(F.collect_list(F.struct("row", code.alias("code")))).alias("all"), count("blank"), count("duplicate"), count("truncated"))
            .select("conv_id", F.col("all")[0]["row"].alias("start"), F.array_join("all.code", "").alias("codes"), F.size("all").alias("n"),
                    "blank", "duplicate", "truncated")
            .withColumn("weights", F.arrow_udf(_run_tables, "array<binary>")("codes")))
    numbers = checked.groupBy("conv_id", "turn").agg(F.lit(1)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count("turn"), F.lit(0)).alias("gaps"))
    plans = (runs.groupBy("conv_id")
             .agg(F.array_sort(F.collect_list(F.struct("start", "codes", "weights"))).alias("runs"), F.sum("n").alias("turns"),
                  *[F.sum(name).alias(name) for name in ("blank", "duplicate", "truncated")])
             .withColumn("plan", F.arrow_udf(_plans, "struct<cost:long,audit:string,steps:array<string>>")("runs")))
    roles = F.regexp_replace(F.array_join("runs.codes", ""), "(.).", "$1")
    legal = F.size(F.regexp_extract_all(roles, F.lit("(?=su|ua|au)"), F.lit(0)))
    plans = stored(plans.select("conv_id", "turns", "blank", "duplicate", "truncated", (F.col("turns") - 1 - legal).alias("illegal"),
                                "plan.cost", "plan.audit", F.arrays_zip("runs.start", "plan.steps").alias("runs")), "repair-plans")

    reports = plans.drop("runs").alias("p").join(numbers.alias("g"), F.col("p.conv_id").eqNullSafe(F.col("g.conv_id"))).select("p.*", "g.gaps")
    step = (plans.select(F.explode("runs").alias("run")).select("run.start", F.posexplode(F.split("run.steps", ",")).alias("k", "edits"))
            .select((F.col("start") + F.col("k")).alias("row"), "edits"))
    edits = F.regexp_extract_all("edits", F.lit("[IKR]."), F.lit(0))
    turns = (checked.select("row", "conv_id", "role", "text").join(step, "row").select("*", F.posexplode(edits).alias("k", "step"))
             .withColumn("edit", F.left("step", F.lit(1))))
    role = F.when(F.col("edit") == "K", F.col("role")).when(F.right("step", F.lit(1)) == "u", "user").otherwise("assistant")
    return reports, turns.select("conv_id", F.struct("row", "k").alias("position"), "edit", role.alias("role"),
                                 F.when(F.col("edit") == "I", "").otherwise(F.col("text")).alias("text"))
