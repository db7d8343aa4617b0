SELECT * FROM raw_fluxes
