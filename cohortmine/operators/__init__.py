"""Table operators: each takes and returns DataFrames.

* ``records``    -- lookup decoding, validation, de-duplication, upserts.
* ``histories``  -- per-entity histories and the cohort tests.
* ``reshape``    -- unpivoting, widening and depth of wide rows.
* ``stats``      -- counts, moments, medians and quantiles per group; top-k.
* ``mining``     -- frequent itemsets and association rules.
* ``rules``      -- slicing, flattening and labelling of mined rules.
* ``sequences``  -- ordered patterns, transitions and gaps in histories.
* ``survival``   -- time to the next event and the risk of one.
* ``hazards``    -- which traits raise the hazard of a next event.
* ``mixtures``   -- typical profiles of baskets.
"""
