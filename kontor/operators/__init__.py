"""Read models: every function takes (spark, folder or Tables, parameters)
and returns a DataFrame computed for all keys at once."""
