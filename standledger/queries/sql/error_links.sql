-- uses: placed_locations
SELECT year, forest_unit, eco_zone, species, module, error, place.locationdimid, own_area,
       stand_area
FROM (SELECT id AS errordimid, module, error FROM smalldimensions
      WHERE source_table = 'errordimension')
LEFT JOIN locationerrordimension link USING (errordimid)
LEFT JOIN placed_locations place ON place.locationdimid = link.locationdimid
