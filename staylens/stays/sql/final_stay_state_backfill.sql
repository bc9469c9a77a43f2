-- A batch gives the same final state as the stream.
-- uses: final_stay_state_stream
SELECT * FROM final_stay_state_stream
