-- The merged state over all bookings of 2017.
-- uses: result_state_readback
SELECT * EXCLUDE (snapshot_no, is_latest) FROM result_state_readback WHERE is_latest
