-- uses: typed_events, labelled_locations
SELECT typed_events.*, batch AS event_batch
FROM typed_events JOIN labelled_locations ON locationdimid = event_location
WHERE set_id IS NOT NULL
