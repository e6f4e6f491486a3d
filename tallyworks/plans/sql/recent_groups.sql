-- like: groups_view
-- but: BETWEEN 0 AND 1000 => BETWEEN 0 AND 90
