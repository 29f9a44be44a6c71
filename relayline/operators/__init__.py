"""DataFrame-to-DataFrame operators of the relay: payload transforms, delivery,
acknowledgement, receipt and log analytics, quantiles and table maintenance."""
