SELECT * FROM current_wave
