"""The fifteen standard reports.

Their definitions are fixed, including some unintuitive behaviour: several group by name or title
rather than by id, which merges distinct entities with the same name. See
``lendlake.plans.variants`` for versions with more conventional semantics.
"""
