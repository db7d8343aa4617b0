-- uses: placed_locations, typed_events, earlier_states
SELECT *
FROM typed_events
JOIN placed_locations ON locationdimid = event_location
JOIN earlier_states USING (previouslocationdimid)
