-- The offers as they would have been made on the replay day.
-- like: combined_offers
-- but: 2022-09-20 => 2022-03-24
-- but: r.bought_at IS NOT NULL => r.bought_at::DATE <= DATE '2022-03-24'
