"""Sequential allocation algorithms that run within a single task on one block's pool memberships."""

import sys
from collections import defaultdict, deque

import pandas as pd
from pyspark import cloudpickle

# Pickle these functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _group_by_key(keys, values):
    groups = defaultdict(deque)
    for key, value in zip(keys, values):
        groups[key].append(value)
    return groups


def take_turns(block: tuple, asks: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
    """Assign each candidate, most senior first, to the earliest facility in their pools with remaining capacity.

    A candidate is skipped if their `claim` belongs to an even earlier facility.
    """
    asks = asks.sort_values("turn")
    offers = offers.sort_values("seniority")
    capacity = dict(zip(asks["turn"], asks["room"]))
    queues = _group_by_key(asks["pool"], asks["turn"])
    claims = dict(zip(offers["seniority"], offers["claim"]))
    picks = []
    for seniority, pools in _group_by_key(offers["seniority"], offers["pool"]).items():
        for pool in pools:
            while queues[pool] and capacity[queues[pool][0]] == 0:
                queues[pool].popleft()
        turn = min((queues[pool][0] for pool in pools if queues[pool]), default=None)
        if turn is not None and (
            pd.isna(claims[seniority]) or turn <= claims[seniority]
        ):
            capacity[turn] -= 1
            picks.append((*block, turn, seniority))
    return pd.DataFrame(picks, columns=["block", "turn", "seniority"])


def maximum_matching(asks: pd.DataFrame, offers: pd.DataFrame) -> pd.DataFrame:
    """Compute a maximum matching between the block's facilities and candidates using augmenting paths."""
    pools_by_facility = _group_by_key(asks["facility_id"], asks["pool"])
    candidates_by_pool = _group_by_key(offers["pool"], offers["candidate_id"])
    unchecked_by_pool = {
        pool: iter(candidates) for pool, candidates in candidates_by_pool.items()
    }
    facility_by_candidate = {}
    candidate_by_facility = {}
    # Pools visited by a failed search can never lie on an augmenting path, so later searches skip them.
    pruned_pools = set()

    def find_augmenting_path(root):
        parents = {}
        visited_pools = set()
        queue = deque([root])
        while queue:
            facility = queue.popleft()
            pools = [
                pool
                for pool in pools_by_facility[facility]
                if pool not in visited_pools and pool not in pruned_pools
            ]
            visited_pools.update(pools)
            for candidate in (
                candidate
                for pool in pools
                for candidate in unchecked_by_pool.get(pool, ())
            ):
                if candidate not in facility_by_candidate:
                    return candidate, {**parents, candidate: facility}
            for candidate in (
                candidate for pool in pools for candidate in candidates_by_pool[pool]
            ):
                if candidate not in parents:
                    parents[candidate] = facility
                    queue.append(facility_by_candidate[candidate])
        pruned_pools.update(visited_pools)
        return None, parents

    for root in sorted(
        pools_by_facility,
        key=lambda facility: (len(pools_by_facility[facility]), facility),
    ):
        candidate, parents = find_augmenting_path(root)
        while candidate is not None:
            facility = facility_by_candidate[candidate] = parents[candidate]
            candidate_by_facility[facility], candidate = (
                candidate,
                candidate_by_facility.get(facility),
            )
    return pd.DataFrame(
        candidate_by_facility.items(), columns=["facility_id", "candidate_id"]
    )
