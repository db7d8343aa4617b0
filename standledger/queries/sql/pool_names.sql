SELECT id, poolname FROM smalldimensions WHERE source_table = 'pooldimension'
