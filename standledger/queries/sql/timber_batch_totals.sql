-- uses: catalogue=timber_catalogue, compile_batches
SELECT * FROM compile_batches
