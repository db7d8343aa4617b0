SELECT * FROM indicator_config
