"""MLlib models of service duration, response time, ideal time, travel time and outcome."""
