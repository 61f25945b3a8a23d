"""Definitions of the three source dumps: their columns and each column's role in a triplet."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, coalesce, get, lit, when

from claimgraph.functions.predicates import (
    ACTION_VERBS,
    CURATOR_LABELS,
    OUTCOME_RELATIONS,
    LabelRules,
)

# Roles that a column can map to. A source omits the roles it has no column for.
COLUMN_ROLES = (
    "chemical",
    "chemical_id",
    "disease",
    "disease_id",
    "phenotype",
    "phenotype_id",
    "evidence",
    "direct_evidence",
)
EXTRA_COLUMN = "extra"


@dataclass(frozen=True, eq=False)
class Source:
    """A source dump. For duplicates across sources, the lower ``rank`` takes precedence."""

    name: str
    rank: int
    table: str
    columns: tuple[str, ...] = field(repr=False)
    roles: Mapping[str, str] = field(repr=False)
    label_column: str = field(repr=False)
    label_rules: LabelRules = field(repr=False)

    @property
    def max_cells(self) -> int:
        return len(self.columns)

    @property
    def min_cells(self) -> int:
        """The field count of a well-formed record without the optional trailing column."""
        return self.max_cells - (self.columns[-1] == EXTRA_COLUMN)

    def cells(self, include_all: bool) -> list[str]:
        """Return all column names, or only those needed to build a triplet."""
        required = {*self.roles.values(), self.label_column}
        return [name for name in self.columns if include_all or name in required]


SourceFrames = Mapping[Source, DataFrame]

# Each dump's columns are listed in file order.
CHEM_DISEASE = Source(
    name="CTD_chemicals_diseases",
    rank=0,
    table="chem_disease",
    columns=(
        "chemicalname",
        "chemicalid",
        "casrn",
        "diseasename",
        "diseaseid",
        "directevidence",
        "inferencegenesymbol",
        "inferencescore",
        "omimids",
        "pubmedids",
    ),
    roles={
        "chemical": "chemicalname",
        "chemical_id": "chemicalid",
        "disease": "diseasename",
        "disease_id": "diseaseid",
        "evidence": "pubmedids",
        "direct_evidence": "directevidence",
    },
    label_column="directevidence",
    label_rules=CURATOR_LABELS,
)

EXPOSURE = Source(
    name="CTD_exposure_events",
    rank=1,
    table="exposure_events",
    columns=(
        "exposurestressorname",
        "exposurestressorid",
        "stressorsourcecategory",
        "stressorsourcedetails",
        "numberofstressorsamples",
        "stressornotes",
        "numberofreceptors",
        "receptors",
        "receptornotes",
        "smokingstatus",
        "age",
        "ageunitsofmeasurement",
        "agequalifier",
        "sex",
        "race",
        "methods",
        "detectionlimit",
        "detectionlimituom",
        "detectionfrequency",
        "medium",
        "exposuremarker",
        "exposuremarkerid",
        "markerlevel",
        "markerunitsofmeasurement",
        "markermeasurementstatistic",
        "assaynotes",
        "studycountries",
        "stateorprovince",
        "citytownregionarea",
        "exposureeventnotes",
        "outcomerelationship",
        "diseasename",
        "diseaseid",
        "phenotypename",
        "phenotypeid",
        "phenotypeactiondegreetype",
        "anatomy",
        "exposureoutcomenotes",
        "reference",
        "associatedstudytitles",
        "enrollmentstartyear",
        "enrollmentendyear",
        "studyfactors",
        "extra",
    ),
    # Exposure phenotypes are keyed by name only, so ``phenotypeid`` is not mapped to a role.
    roles={
        "chemical": "exposurestressorname",
        "chemical_id": "exposurestressorid",
        "disease": "diseasename",
        "disease_id": "diseaseid",
        "phenotype": "phenotypename",
        "evidence": "reference",
    },
    label_column="outcomerelationship",
    label_rules=OUTCOME_RELATIONS,
)

PHENO = Source(
    name="CTD_pheno_term_ixns",
    rank=2,
    table="pheno_interactions",
    columns=(
        "chemicalname",
        "chemicalid",
        "casrn",
        "phenotypename",
        "phenotypeid",
        "comentionedterms",
        "organism",
        "organismid",
        "interaction",
        "interactionactions",
        "anatomyterms",
        "inferencegenesymbols",
        "pubmedids",
        "extra",
    ),
    roles={
        "chemical": "chemicalname",
        "chemical_id": "chemicalid",
        "phenotype": "phenotypename",
        "phenotype_id": "phenotypeid",
        "evidence": "pubmedids",
    },
    label_column="interactionactions",
    label_rules=ACTION_VERBS,
)

SOURCES = (CHEM_DISEASE, EXPOSURE, PHENO)
SOURCE_NAMES = tuple(source.name for source in SOURCES)


def get_source_name(rank: Column | str) -> Column:
    """Return the name of the source with the given rank."""
    return get(array(*map(lit, SOURCE_NAMES)), rank)


def get_source_attribute(name: Column, attribute: str) -> Column:
    """Return an attribute of the named source, such as ``rank``, or null for an unknown name."""
    return coalesce(*(when(name == s.name, getattr(s, attribute)) for s in SOURCES))
