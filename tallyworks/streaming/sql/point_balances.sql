-- uses: apply_point_transfers
SELECT checking_peer, checked_peer, points_amount FROM apply_point_transfers
