"""Journal entry testing for auditors: reversals, circular flows, spikes, open-item clearing and sampling."""
