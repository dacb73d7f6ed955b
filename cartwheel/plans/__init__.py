"""The shop's analytical, maintenance and operational jobs, as DataFrame plans."""
