SELECT event.id AS disturbancedimid, event.locationdimid AS event_location,
       event.previouslocationdimid, event.area AS event_area,
       kind.disturbancetype AS disturbance_code, kind.disturbancetypename AS disturbance_type
FROM disturbancedimension event
JOIN smalldimensions kind
  ON kind.source_table = 'disturbancetypedimension' AND kind.id = event.disturbancetypedimid
