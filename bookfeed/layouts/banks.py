"""The built-in layout catalog, which all jobs use by default."""

from bookfeed.layouts.german import AMAZONVISA, COMDIRECT, PAYPAL, VWBANK
from bookfeed.layouts.revolut import REVOLUT
from bookfeed.layouts.spec import Catalog
from bookfeed.layouts.turkish import CEPTETEB, ENPARA, ENPARACC
from bookfeed.layouts.wallet import WALLET

# Listed in detection order. A cepteteb file with an extra column can also match enparacc, so the order matters.
BUILT_IN = Catalog(
    (AMAZONVISA, CEPTETEB, COMDIRECT, ENPARACC, ENPARA, PAYPAL, REVOLUT, VWBANK, WALLET)
)
