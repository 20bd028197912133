"""Table operators: reshaping, pairing, trailing windows, validation, careers,
recent form, splits and live scoreboard state. Each is a DataFrame-to-DataFrame
function that Catalyst plans as a whole."""
